-- uses: game_sides
SELECT rule, coalesce(list_count(results), 0) AS checked_sides,
    coalesce(list_count(results) - list_sum(results::INT[]), 0)::BIGINT AS broken_sides
FROM (
    SELECT list(pts = 2 * fgm + fg3m + ftm) AS points_add_up,
        list(reb = oreb + dreb) AS rebounds_add_up,
        list(plus_minus = pts - opp_pts) AS margin_matches_score,
        list(abs(fg_pct - fgm / nullif(fga, 0)) <= 0.001) AS shooting_matches_shots,
        list(fgm <= fga) AS field_goals_within_tries,
        list(fg3m <= fg3a) AS threes_within_tries,
        list(ftm <= fta) AS free_throws_within_tries
    FROM game_sides
)
UNPIVOT INCLUDE NULLS (results FOR rule IN (COLUMNS(*)))
