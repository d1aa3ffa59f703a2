-- Each team's longest runs of wins and of losses in a season, and its last run.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), sides AS (
    SELECT game_code, game_date, team_id, sum(score) AS points
    FROM scored
    WHERE team_id <> '0'
    GROUP BY ALL
), results AS (
    SELECT *,
           (year(game_date) - (month(game_date) < 9)::INT)::INT AS season,
           2 * points - sum(points) OVER game AS margin
    FROM sides
    WINDOW game AS (PARTITION BY game_code, game_date)
    QUALIFY count(*) OVER game = 2
), numbered AS (
    SELECT *,
           CASE sign(margin) WHEN 1 THEN 'won' WHEN -1 THEN 'lost' ELSE 'level' END AS result,
           row_number() OVER (PARTITION BY season, team_id ORDER BY game_date, game_code) AS game_no
    FROM results
), islands AS (
    SELECT *,
           game_no - rank() OVER (PARTITION BY season, team_id, result ORDER BY game_no) AS island
    FROM numbered
), runs AS (
    SELECT season, team_id, result, island, count(*) AS length, max(game_no) AS last_no
    FROM islands
    GROUP BY ALL
)
SELECT season, team_id,
       sum(length)::BIGINT AS games,
       coalesce(max(length) FILTER (result = 'won'), 0) AS longest_won,
       coalesce(max(length) FILTER (result = 'lost'), 0) AS longest_lost,
       arg_max(result, last_no) AS current_result,
       arg_max(length, last_no) AS current_length
FROM runs
GROUP BY season, team_id
