-- Each team's counted points in a game, against the highest total in its descriptions.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
)
SELECT game_code, game_date, team_id, sum(score)::BIGINT AS counted_points,
       max(try_cast(regexp_extract(description, '^\[[A-Z]{3} (\d{1,3})-\d{1,3}\]', 1) AS BIGINT))
           AS announced_points,
       counted_points - announced_points AS difference
FROM scored
WHERE team_id <> '0'
GROUP BY game_code, game_date, team_id
