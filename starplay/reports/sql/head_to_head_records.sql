-- The record of every two teams that have met, and their last meeting.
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
)
SELECT a.team_id AS team_a, b.team_id AS team_b,
       count(*) AS games,
       count(*) FILTER (a.margin > 0) AS wins_a,
       count(*) FILTER (b.margin > 0) AS wins_b,
       avg(a.margin) AS mean_margin_a,
       max(game_date) AS last_game_date,
       last(CASE sign(a.margin) WHEN 1 THEN a.team_id WHEN -1 THEN b.team_id END
            ORDER BY game_date, game_code) AS last_winner_id
FROM results AS a JOIN results AS b USING (game_code, game_date)
WHERE a.team_id < b.team_id
GROUP BY a.team_id, b.team_id
