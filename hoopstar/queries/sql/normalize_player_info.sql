SELECT person_id AS player_id, @text(display_name) AS display_name, @time(birthdate) AS birthdate,
    @text(school) AS school, @text(country) AS country,
    replace(@text(height), '-', ',') AS height,
    if(@number(weight) > 500, @number(weight) / 10, @number(weight)) AS weight,
    coalesce(@whole(season_exp), 0) AS season_exp,
    @text(court_position) AS court_position, team_id,
    @real(from_year) AS from_year, @real(to_year) AS to_year,
    @text(draft_year) AS draft_year, @text(draft_round) AS draft_round
FROM common_player_info_raw
WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0
