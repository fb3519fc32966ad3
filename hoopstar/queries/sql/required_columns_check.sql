-- uses: column_totals
SELECT table_name, column_name, row_count, null_count, null_count = 0 AS passed
FROM column_totals
WHERE position = 1 OR column_name IN (
    'full_name', 'team_id_home', 'team_id_away',
    'game_date', 'pts_home', 'pts_away', 'game_date_est'
)
