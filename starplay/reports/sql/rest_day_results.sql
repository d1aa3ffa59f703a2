-- Results by the free days, up to three, since the team's last game day of the season.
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
), rested AS (
    SELECT *,
           game_date - 1 - (
               SELECT max(game_date) FROM results AS earlier
               WHERE earlier.season = later.season AND earlier.team_id = later.team_id
                 AND earlier.game_date < later.game_date
           ) AS free_days
    FROM results AS later
)
SELECT season, least(free_days, 3)::INT AS rest_days,
       count(*) AS games, avg((margin > 0)::INT) AS win_pct, avg(margin) AS mean_margin
FROM rested
WHERE free_days IS NOT NULL
GROUP BY ALL
