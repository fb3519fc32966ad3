-- uses: player_builds
SELECT scope, court_position, count(*) AS pairs,
    if(min(x) < max(x), round(regr_slope(y, x), 6), NULL) AS slope,
    if(min(x) < max(x), round(regr_intercept(y, x), 6), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), round(corr(y, x), 6), NULL) AS correlation
FROM (
    SELECT 'position', court_position, height_inches, weight FROM player_builds
    UNION ALL
    SELECT 'all', 'all', height_inches, weight FROM player_builds
) AS points (scope, court_position, x, y)
WHERE court_position IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
