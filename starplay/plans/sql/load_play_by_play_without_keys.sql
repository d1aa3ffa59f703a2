-- Each staged play once per dated schedule row of its game, apart from the generated keys.
SELECT game_code, game_date, description, event_type, locx, locy, make_type, player_id, team_id
FROM staging_pbp JOIN staging_schedule USING (game_code)
WHERE game_date IS NOT NULL
