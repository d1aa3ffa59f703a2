-- Each player's figures in each game.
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
SELECT game_code, game_date, player_id, sum(score)::BIGINT AS points,
       count(*) FILTER (description LIKE '%: Made%' OR description LIKE '%: Missed%') AS shots,
       count(*) FILTER (description LIKE '%: Made%') AS shots_made,
       count(*) FILTER (description LIKE '%3pt Shot%') AS threes,
       count(*) FILTER (score = 3) AS threes_made,
       count(*) FILTER (description LIKE '%Free Throw%') AS free_throws,
       count(*) FILTER (description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%')
           AS free_throws_made,
       count(*) FILTER (event_type = '4') AS rebounds,
       count(*) FILTER (event_type = '5') AS turnovers,
       count(*) FILTER (event_type = '6') AS fouls
FROM scored
WHERE player_id <> '0'
GROUP BY ALL
