-- Each of a player's games with the recent average, the earlier average and the career total.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), performances AS (
    SELECT game_date, game_code, player_id, sum(score)::BIGINT AS points
    FROM scored
    WHERE player_id <> '0'
    GROUP BY ALL
)
SELECT player_id, game_date, game_code, row_number() OVER career::INT AS game_no, points,
       avg(points) OVER (career ROWS 4 PRECEDING) AS recent_avg,
       avg(points) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_avg,
       sum(points) OVER career::BIGINT AS career_points
FROM performances
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_code)
