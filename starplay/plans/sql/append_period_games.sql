-- The new games of the last 30 days, each with the shortest period that holds it.
WITH dates AS (
    SELECT game_code, max(game_date) AS game_date FROM staging_schedule GROUP BY ALL
), delivered AS (
    SELECT game_code, game_date, description, event_type, locx, locy, make_type, player_id, team_id
    FROM staging_pbp JOIN dates USING (game_code)
    WHERE game_date IS NOT NULL
), aged AS (
    SELECT *, (SELECT max(game_date) FROM delivered) + 1 - game_date AS age FROM delivered
)
SELECT game_code, game_date,
       CASE WHEN age <= 1 THEN 'day' WHEN age <= 7 THEN 'week' ELSE 'month' END AS loaded_by,
       count(*) AS plays
FROM aged
WHERE age <= 30 AND game_code NOT IN (SELECT game_code FROM play_by_play)
GROUP BY ALL
