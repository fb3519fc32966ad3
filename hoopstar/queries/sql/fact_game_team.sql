-- uses: fact_with_win
SELECT * EXCLUDE (opp_pts, win) FROM fact_with_win
