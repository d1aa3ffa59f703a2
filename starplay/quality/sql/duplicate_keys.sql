-- Each repeated dimension key, with its rows and its different rows.
SELECT 'players' AS table_name, player_id AS key_value,
       count(*) AS row_count, count(DISTINCT players) AS distinct_rows
FROM players GROUP BY player_id HAVING count(player_id) > 1
UNION ALL
SELECT 'teams' AS table_name, team_id AS key_value,
       count(*) AS row_count, count(DISTINCT teams) AS distinct_rows
FROM teams GROUP BY team_id HAVING count(team_id) > 1
UNION ALL
SELECT 'game_schedule' AS table_name, game_code AS key_value,
       count(*) AS row_count, count(DISTINCT game_schedule) AS distinct_rows
FROM game_schedule GROUP BY game_code HAVING count(game_code) > 1
