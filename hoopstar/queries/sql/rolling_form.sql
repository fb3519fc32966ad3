-- uses: team_schedule
SELECT team_id, game_id, game_date, game_no, avg(win::INT) OVER last_ten AS form_winrate,
    avg(pts) OVER last_ten AS form_ppg
FROM team_schedule
WINDOW last_ten AS (PARTITION BY team_id ORDER BY game_no ROWS 9 PRECEDING)
