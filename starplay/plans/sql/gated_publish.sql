-- The tests of the candidate star, and the rows that readers see afterwards.
WITH tested AS (
    SELECT 'play_by_play' AS table_name, count(*) AS candidate_rows, count(*) > 10 AS passed,
           (SELECT count(*) FROM play_by_play) AS old_rows
    FROM staging_pbp JOIN staging_schedule USING (game_code)
    WHERE game_date IS NOT NULL
    UNION ALL
    SELECT 'game_schedule', count(*), count(*) = count(DISTINCT game_code),
           (SELECT count(*) FROM game_schedule)
    FROM staging_schedule
    UNION ALL
    SELECT 'players', count(*), count(*) = count(DISTINCT player_id),
           (SELECT count(*) FROM players)
    FROM staging_players
    UNION ALL
    SELECT 'teams', count(*), count(*) = count(DISTINCT team_id),
           (SELECT count(*) FROM teams)
    FROM staging_teams
)
SELECT table_name, candidate_rows, passed, bool_and(passed) OVER () AS published,
       if(bool_and(passed) OVER (), candidate_rows, old_rows) AS visible_rows
FROM tested
