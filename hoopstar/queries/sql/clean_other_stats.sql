SELECT * REPLACE (
    @text(team_abbreviation_home) AS team_abbreviation_home,
    @text(team_abbreviation_away) AS team_abbreviation_away,
    @text(team_city_home) AS team_city_home, @text(team_city_away) AS team_city_away,
    @real(team_turnovers_home) AS team_turnovers_home,
    @real(team_turnovers_away) AS team_turnovers_away,
    @real(total_turnovers_home) AS total_turnovers_home,
    @real(total_turnovers_away) AS total_turnovers_away,
    @real(team_rebounds_home) AS team_rebounds_home,
    @real(team_rebounds_away) AS team_rebounds_away,
    @real(pts_off_to_home) AS pts_off_to_home, @real(pts_off_to_away) AS pts_off_to_away
)
FROM other_stats_raw
WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0
