-- uses: fact_game_team
WITH first_rows AS (
    SELECT game_id AS first_key, side AS second_key, * FROM fact_game_team
    ORDER BY ALL NULLS FIRST
    LIMIT 10
)
SELECT (row_number() OVER ())::INT AS rank, * EXCLUDE (first_key, second_key) FROM first_rows
