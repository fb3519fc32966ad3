SELECT id AS team_id, @text(full_name) AS full_name, @text(abbreviation) AS abbreviation,
    @text(nickname) AS nickname, @text(city) AS city, @text(state) AS state,
    @real(year_founded) AS year_founded
FROM team_raw
