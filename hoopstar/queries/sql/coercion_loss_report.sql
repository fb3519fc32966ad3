WITH cells AS (
    SELECT column_name, target_type, @text(value) AS content, CASE
        WHEN name IS NULL THEN NULL
        WHEN value IS NULL THEN 'null'
        WHEN @text(value) IS NULL THEN 'token'
        WHEN target_type = 'bigint' AND @whole(value) IS NULL THEN 'junk'
        WHEN target_type = 'double' AND @number(value) IS NULL THEN 'junk'
        WHEN target_type = 'timestamp' AND @time(value) IS NULL THEN 'junk'
        ELSE 'kept' END AS fate
    FROM (VALUES
        ('gameid', 'bigint'), ('teamid', 'bigint'), ('video_available', 'bigint'),
        ('fecha', 'timestamp'), ('updated_dt', 'timestamp'),
        ('pts', 'double'), ('fg_pct', 'double'), ('wl', 'string'), ('remark', 'string')
    ) AS targets (column_name, target_type)
    LEFT JOIN (FROM score_sheet_raw UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*))))
        ON name = column_name
)
SELECT column_name, target_type,
    count(*) FILTER (fate = 'null') AS null_values,
    count(*) FILTER (fate = 'token') AS token_values,
    count(*) FILTER (fate = 'junk') AS junk_values,
    count(*) FILTER (fate = 'kept') AS kept_values,
    first(content ORDER BY uses DESC, content) FILTER (fate = 'junk') AS top_junk
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, content) AS uses FROM cells)
GROUP BY ALL
