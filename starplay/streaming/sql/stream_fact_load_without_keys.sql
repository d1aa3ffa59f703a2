-- Each staged play with its game's latest date, apart from the generated keys.
WITH dates AS (
    SELECT game_code, max(game_date) AS game_date FROM staging_schedule GROUP BY ALL
), delivered AS (
    SELECT game_code, game_date, description, event_type, locx, locy, make_type, player_id, team_id
    FROM staging_pbp JOIN dates USING (game_code)
    WHERE game_date IS NOT NULL
)
SELECT * FROM delivered
