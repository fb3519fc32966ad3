-- uses: stream_team_metrics
SELECT season_id, team_id, wins, games - wins AS losses, winrate, ppg,
    (row_number() OVER (PARTITION BY season_id ORDER BY winrate DESC, wins DESC, team_id))::INT
        AS rank
FROM stream_team_metrics
