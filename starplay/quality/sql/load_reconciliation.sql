-- Each staged game's plays, schedule rows and resulting fact rows.
WITH codes AS (
    SELECT game_code FROM staging_pbp UNION SELECT game_code FROM staging_schedule
), fact AS (
    SELECT game_code FROM staging_pbp JOIN staging_schedule USING (game_code)
    WHERE game_date IS NOT NULL
), counted AS (
    SELECT game_code,
           (SELECT count(*) FROM staging_pbp WHERE game_code = codes.game_code) AS staged_plays,
           (SELECT count(*) FROM staging_schedule WHERE game_code = codes.game_code)
               AS schedule_rows,
           (SELECT count(*) FROM fact WHERE game_code = codes.game_code) AS fact_rows
    FROM codes
    WHERE game_code IS NOT NULL
)
SELECT *,
       CASE
           WHEN staged_plays = 0 THEN 'no_plays'
           WHEN schedule_rows = 0 THEN 'unscheduled'
           WHEN fact_rows = 0 THEN 'undated'
           WHEN fact_rows > staged_plays THEN 'multiplied'
           ELSE 'ok'
       END AS status
FROM counted
