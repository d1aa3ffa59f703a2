-- Every player's details beside each franchise that their plays name.
WITH details AS (
    SELECT player_id, first_name || ' ' || last_name AS full_name, position, college_name
    FROM players
), franchises AS (
    SELECT team_id, full_name AS team_name FROM teams WHERE isnbafranchise
)
SELECT player_id, team_id, full_name, position, college_name, team_name,
       min(game_date) AS first_game_date, max(game_date) AS last_game_date
FROM play_by_play JOIN details USING (player_id) JOIN franchises USING (team_id)
WHERE full_name IS NOT NULL
GROUP BY ALL
