-- The foreign-key values that their dimension lacks.
WITH orphans (source_column, missing_value) AS (
    SELECT 'play_by_play.game_code', game_code
    FROM play_by_play ANTI JOIN game_schedule USING (game_code)
    UNION ALL
    SELECT 'play_by_play.player_id', player_id
    FROM play_by_play ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'play_by_play.team_id', team_id
    FROM play_by_play ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'players.team_id', team_id
    FROM players ANTI JOIN teams USING (team_id)
)
SELECT *, count(*) AS row_count, missing_value IN ('0', 'null') AS is_placeholder
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY source_column, missing_value
