-- Breadth-first search from the featured player through the sides that players shared.
WITH RECURSIVE squads AS MATERIALIZED (
    SELECT DISTINCT game_code, game_date, team_id, player_id
    FROM play_by_play
    WHERE player_id <> '0' AND team_id <> '0'
), reached (player_id, links) USING KEY (player_id) AS (
    SELECT player_id, 0 FROM players WHERE first_name || ' ' || last_name = 'Tavrin Okselund'
    UNION ALL
    SELECT DISTINCT mate.player_id, links + 1
    FROM reached
    JOIN squads AS own USING (player_id)
    JOIN squads AS mate USING (game_code, game_date, team_id)
    WHERE mate.player_id NOT IN (SELECT player_id FROM recurring.reached)
)
SELECT DISTINCT player_id, links FROM squads LEFT JOIN reached USING (player_id)
