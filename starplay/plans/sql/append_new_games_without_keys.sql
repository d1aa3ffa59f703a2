-- The loaded plays and those of newly delivered games, apart from the generated keys.
WITH dates AS (
    SELECT game_code, max(game_date) AS game_date FROM staging_schedule GROUP BY ALL
), delivered AS (
    SELECT game_code, game_date, description, event_type, locx, locy, make_type, player_id, team_id
    FROM staging_pbp JOIN dates USING (game_code)
    WHERE game_date IS NOT NULL
)
SELECT pk_id AS old_pk_id, * EXCLUDE (pk_id) FROM play_by_play
UNION ALL
SELECT NULL, * FROM delivered WHERE game_code NOT IN (SELECT game_code FROM play_by_play)
