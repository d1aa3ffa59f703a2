-- The fact after delivered games have replaced their old plays, apart from the keys.
WITH dates AS (
    SELECT game_code, max(game_date) AS game_date FROM staging_schedule GROUP BY ALL
), delivered AS (
    SELECT game_code, game_date, description, event_type, locx, locy, make_type, player_id, team_id
    FROM staging_pbp JOIN dates USING (game_code)
    WHERE game_date IS NOT NULL
)
SELECT * EXCLUDE (pk_id), 'kept' AS origin
FROM play_by_play
WHERE game_code NOT IN (SELECT game_code FROM delivered)
UNION ALL
SELECT *, if(game_code IN (SELECT game_code FROM play_by_play), 'replaced', 'new') FROM delivered
