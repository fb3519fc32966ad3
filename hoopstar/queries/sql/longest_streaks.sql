-- uses: team_schedule
WITH runs AS (
    SELECT team_id, win, count(*) AS n, min(game_date)::DATE AS began
    FROM (
        SELECT *, game_no - row_number() OVER (PARTITION BY team_id, win ORDER BY game_no) AS run
        FROM team_schedule
    )
    GROUP BY team_id, win, run
)
SELECT team_id, sum(n)::BIGINT AS games,
    coalesce(max(n) FILTER (win), 0) AS longest_wins,
    first(began ORDER BY n DESC, began) FILTER (win) AS wins_from,
    coalesce(max(n) FILTER (NOT win), 0) AS longest_losses,
    first(began ORDER BY n DESC, began) FILTER (NOT win) AS losses_from
FROM runs
GROUP BY team_id
