SELECT * REPLACE (
    @time(game_date) AS game_date,
    @text(season_type) AS season_type,
    @text(team_abbreviation_home) AS team_abbreviation_home,
    @text(team_abbreviation_away) AS team_abbreviation_away,
    @text(team_name_home) AS team_name_home, @text(team_name_away) AS team_name_away,
    @text(matchup_home) AS matchup_home, @text(matchup_away) AS matchup_away,
    @text(wl_home) AS wl_home, @text(wl_away) AS wl_away,
    @real(fgm_home) AS fgm_home, @real(fgm_away) AS fgm_away,
    @real(fga_home) AS fga_home, @real(fga_away) AS fga_away,
    @real(fg_pct_home) AS fg_pct_home, @real(fg_pct_away) AS fg_pct_away,
    @real(fg3m_home) AS fg3m_home, @real(fg3m_away) AS fg3m_away,
    @real(fg3a_home) AS fg3a_home, @real(fg3a_away) AS fg3a_away,
    @real(fg3_pct_home) AS fg3_pct_home, @real(fg3_pct_away) AS fg3_pct_away,
    @real(ftm_home) AS ftm_home, @real(ftm_away) AS ftm_away,
    @real(fta_home) AS fta_home, @real(fta_away) AS fta_away,
    @real(ft_pct_home) AS ft_pct_home, @real(ft_pct_away) AS ft_pct_away,
    @real(oreb_home) AS oreb_home, @real(oreb_away) AS oreb_away,
    @real(dreb_home) AS dreb_home, @real(dreb_away) AS dreb_away,
    @real(reb_home) AS reb_home, @real(reb_away) AS reb_away,
    @real(ast_home) AS ast_home, @real(ast_away) AS ast_away,
    @real(stl_home) AS stl_home, @real(stl_away) AS stl_away,
    @real(blk_home) AS blk_home, @real(blk_away) AS blk_away,
    @real(tov_home) AS tov_home, @real(tov_away) AS tov_away,
    @real(pf_home) AS pf_home, @real(pf_away) AS pf_away,
    @real(pts_home) AS pts_home, @real(pts_away) AS pts_away
)
FROM game_raw
WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0
