-- Twenty iterations of each team's shrunken mean of margin plus the opponent's rating.
WITH RECURSIVE scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), totals AS (
    SELECT game_code, game_date, team_id, sum(score) AS points
    FROM scored
    WHERE team_id <> '0'
    GROUP BY game_code, game_date, team_id
    QUALIFY count(*) OVER (PARTITION BY game_code, game_date) = 2
), sides AS (
    SELECT (year(game_date) - (month(game_date) < 9)::INT)::INT AS season,
           own.team_id, other.team_id AS opponent_id, own.points - other.points AS margin
    FROM totals AS own JOIN totals AS other USING (game_code, game_date)
    WHERE own.team_id <> other.team_id
), ratings AS (
    SELECT DISTINCT 0 AS step, season, team_id, 0::DOUBLE AS rating FROM sides
    UNION ALL
    SELECT step + 1, sides.season, sides.team_id, sum(margin + rating) / (count(*) + 2)
    FROM sides JOIN ratings ON ratings.season = sides.season AND ratings.team_id = opponent_id
    WHERE step < 20
    GROUP BY ALL
)
SELECT season, team_id, count(*) AS games, avg(margin) AS mean_margin, any_value(rating) AS rating
FROM sides JOIN ratings USING (season, team_id)
WHERE step = 20
GROUP BY ALL
