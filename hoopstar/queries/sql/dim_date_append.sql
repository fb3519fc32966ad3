-- uses: clean_summaries, clean_updates
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, year(d)::INT AS year,
    month(d)::INT AS month, day(d)::INT AS day, monthname(d) AS month_name,
    quarter(d)::INT AS quarter, (dayofweek(d) + 1)::INT AS weekday, dayname(d) AS weekday_name,
    first(delivery_no ORDER BY delivery_no NULLS FIRST) AS added_in
FROM (
    SELECT game_date_est::DATE AS d, NULL::INT AS delivery_no FROM clean_summaries
    UNION ALL
    SELECT game_date, delivery_no FROM clean_updates
)
WHERE d IS NOT NULL
GROUP BY d
