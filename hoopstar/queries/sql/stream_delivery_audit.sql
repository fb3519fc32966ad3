-- uses: clean_updates
SELECT delivery_no, count(*) AS row_count, count(DISTINCT update_id) AS updates,
    row_count - updates AS resent_rows,
    count(DISTINCT update_id) FILTER (game_id IS NULL OR game_date IS NULL) AS rejected_updates,
    min(revised_at) AS oldest_revision, max(revised_at) AS newest_revision,
    row_count - lag(count(*), 1, 0) OVER (ORDER BY delivery_no) AS row_change
FROM clean_updates
GROUP BY delivery_no
