-- Ten iterations of fitting shooters' effects (odd steps), then defences' (even steps).
WITH RECURSIVE games AS (
    SELECT game_code, game_date, min(team_id) AS team_a, max(team_id) AS team_b
    FROM play_by_play
    WHERE team_id <> '0'
    GROUP BY ALL HAVING count(DISTINCT team_id) = 2
), shots AS MATERIALIZED (
    SELECT player_id, if(team_id = team_a, team_b, team_a) AS defender,
           (description LIKE '%: Made%')::INT AS made, avg(made) OVER () AS base
    FROM play_by_play JOIN games USING (game_code, game_date)
    WHERE player_id <> '0' AND team_id IN (team_a, team_b)
      AND (description LIKE '%: Made%' OR description LIKE '%: Missed%')
), effects AS (
    SELECT DISTINCT 0 AS step, defender AS id, 0::DOUBLE AS effect FROM shots
    UNION ALL
    SELECT step + 1, fitted, sum(made - base - effect) / (count(*) + 50)
    FROM (
        SELECT *, 0 AS parity, defender AS given, player_id AS fitted FROM shots
        UNION ALL SELECT *, 1, player_id, defender FROM shots
    )
    JOIN effects ON id = given AND step % 2 = parity
    WHERE step < 20
    GROUP BY ALL
)
SELECT player_id, count(*) AS shots, avg(made) AS raw_pct, any_value(base + effect) AS adjusted_pct
FROM shots JOIN effects ON id = player_id AND step = 19
GROUP BY player_id
