-- uses: game_sides
SELECT (abs(season_id % 10000) // 10 * 10)::INT AS decade, metric, count(*) AS n,
    avg(x) FILTER (win) AS mean_in_wins, avg(x) FILTER (NOT win) AS mean_in_losses,
    if(min(x) < max(x) AND min(win) < max(win), round(corr(x, win::INT), 6), NULL) AS correlation
FROM game_sides
UNPIVOT (x FOR metric IN (fg_pct, fg3_pct, ft_pct, oreb, dreb, ast, stl, blk, tov, pf))
WHERE pts IS NOT NULL AND season_id IS NOT NULL
GROUP BY ALL
