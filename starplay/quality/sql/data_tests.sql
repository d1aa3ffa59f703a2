-- The four tests after a load, and which of them a run that stops at a failure reaches.
WITH tests AS (
    SELECT 1 AS test_no, 'players' AS table_name, count(*) AS observed, count(*) = 0 AS passed
    FROM (SELECT 1 FROM players GROUP BY player_id HAVING count(player_id) > 1)
    UNION ALL
    SELECT 2, 'teams', count(*), count(*) = 0
    FROM (SELECT 1 FROM teams GROUP BY team_id HAVING count(team_id) > 1)
    UNION ALL
    SELECT 3, 'game_schedule', count(*), count(*) = 0
    FROM (SELECT 1 FROM game_schedule GROUP BY game_code HAVING count(game_code) > 1)
    UNION ALL
    SELECT 4, 'play_by_play', count(*), count(*) > 10 FROM play_by_play
)
SELECT *, test_no <= (SELECT coalesce(min(test_no), 4) FROM tests WHERE NOT passed) AS reached
FROM tests
