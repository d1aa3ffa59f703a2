-- Each staged play, and whether the clean dimensions hold its game, player and team.
WITH clean_games AS (
    SELECT game_code, any_value(game_date) AS game_date
    FROM (SELECT DISTINCT * EXCLUDE (game_id) FROM staging_schedule WHERE game_date IS NOT NULL)
    GROUP BY game_code HAVING count(game_code) = 1
), clean_players AS (
    SELECT player_id FROM (SELECT DISTINCT * FROM staging_players)
    GROUP BY player_id HAVING count(player_id) = 1
), clean_teams AS (
    SELECT team_id FROM (SELECT DISTINCT * FROM staging_teams)
    GROUP BY team_id HAVING count(team_id) = 1
)
SELECT game_code, game_date, description, event_type, locx, locy, make_type, player_id, team_id,
       CASE
           WHEN game_date IS NULL THEN 'no_game'
           WHEN player_id <> '0' AND player_id NOT IN (FROM clean_players) THEN 'no_player'
           WHEN team_id <> '0' AND team_id NOT IN (FROM clean_teams) THEN 'no_team'
           ELSE 'loaded'
       END AS outcome
FROM staging_pbp LEFT JOIN clean_games USING (game_code)
