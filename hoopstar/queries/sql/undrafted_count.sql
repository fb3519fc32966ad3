-- uses: normalize_player_info
SELECT count(*) AS players,
    count(*) FILTER (draft_round IS NULL OR @number(draft_round) = 0) AS undrafted,
    count(*) FILTER (NOT @is_number(draft_round)) AS other_text
FROM normalize_player_info
