-- uses: best_teams, age_winrate_correlation, undrafted_count, yearly_trend, most_consistent
-- uses: home_advantage, team_efficiency, longest_streaks, height_weight, best_recent
SELECT 1 AS question, 'best_teams' AS answer, count(*) AS row_count,
    first(team_id ORDER BY rank) AS team_id, first(performance_score ORDER BY rank) AS headline
FROM best_teams
UNION ALL
SELECT 2, 'age_winrate_correlation', count(*), NULL, max(correlation) FROM age_winrate_correlation
UNION ALL
SELECT 3, 'undrafted_count', count(*), NULL, max(undrafted) FROM undrafted_count
UNION ALL
SELECT 4, 'yearly_trend', count(*), NULL, first(avg_pts ORDER BY year DESC) FROM yearly_trend
UNION ALL
SELECT 5, 'most_consistent', count(*), first(team_id ORDER BY rank),
    first(consistency ORDER BY rank)
FROM most_consistent
UNION ALL
SELECT 6, 'home_advantage', count(*), first(team_id ORDER BY rank), first(home_edge ORDER BY rank)
FROM home_advantage
UNION ALL
SELECT 7, 'team_efficiency', count(*), first(team_id ORDER BY off_eff DESC, team_id), max(off_eff)
FROM team_efficiency
UNION ALL
SELECT 8, 'longest_streaks', count(*), first(team_id ORDER BY longest_wins DESC, team_id),
    max(longest_wins)
FROM longest_streaks
UNION ALL
SELECT 9, 'height_weight', count(*), NULL, avg(weight) FROM height_weight
UNION ALL
SELECT 10, 'best_recent', count(*), first(team_id ORDER BY rank),
    first(winrate_recent ORDER BY rank)
FROM best_recent
