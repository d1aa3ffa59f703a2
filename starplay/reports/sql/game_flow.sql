-- Each game's lead changes, largest lead, longest run and comeback, followed play by play.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), games AS (
    SELECT game_code, game_date, min(team_id) AS team_a, max(team_id) AS team_b
    FROM play_by_play
    WHERE team_id <> '0'
    GROUP BY ALL HAVING count(DISTINCT team_id) = 2
), baskets AS (
    SELECT game_code, game_date, pk_id, team_id, score,
           sum(if(team_id = team_a, score, -score)) OVER in_game AS gap,
           row_number() OVER in_game
           - row_number() OVER (PARTITION BY game_code, game_date, team_id ORDER BY pk_id) AS island
    FROM scored JOIN games USING (game_code, game_date)
    WHERE score > 0 AND team_id IN (team_a, team_b)
    WINDOW in_game AS (PARTITION BY game_code, game_date ORDER BY pk_id)
), followed AS (
    SELECT *,
           lag(nullif(sign(gap), 0) IGNORE NULLS)
               OVER (PARTITION BY game_code, game_date ORDER BY pk_id) AS leader_before,
           sum(score) OVER (PARTITION BY game_code, game_date, team_id, island) AS run
    FROM baskets
)
SELECT game_code, game_date,
       count(*) FILTER (gap * leader_before < 0) AS lead_changes,
       coalesce(max(abs(gap)), 0)::BIGINT AS largest_lead,
       coalesce(max(run), 0)::BIGINT AS longest_run,
       CASE sign(arg_max(gap, pk_id))
           WHEN 1 THEN greatest(-min(gap), 0)
           WHEN -1 THEN greatest(max(gap), 0)
       END::BIGINT AS comeback
FROM games LEFT JOIN followed USING (game_code, game_date)
GROUP BY game_code, game_date
