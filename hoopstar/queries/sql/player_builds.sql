-- Every player's position, weight, and height in both readings.
-- uses: normalize_player_info
SELECT player_id, court_position, weight,
    try_cast(regexp_extract(p.height, '\d+(\.\d+)?') AS DOUBLE) AS height,
    CASE WHEN regexp_full_match(p.height, '\d,\d\d?') AND try_cast(p.height[3:] AS INT) <= 11
        THEN 12 * p.height[1]::INT + p.height[3:]::INT END AS height_inches
FROM normalize_player_info p
