-- Effective and true shooting per season, with a percentile among players with 20 shots.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), seasons AS (
    SELECT (year(game_date) - (month(game_date) < 9)::INT)::INT AS season, player_id,
           count(*) FILTER (description LIKE '%: Made%' OR description LIKE '%: Missed%') AS shots,
           sum(score)::BIGINT AS points,
           sum(if(score > 1, score, 0)) / (2 * shots) AS effective_pct,
           points / (2 * (shots + 0.44::DOUBLE * count(*) FILTER (description LIKE '%Free Throw%')))
               AS true_pct
    FROM scored
    WHERE player_id <> '0'
    GROUP BY season, player_id
    HAVING shots > 0
)
SELECT *,
       CASE WHEN shots >= 20 THEN
           (rank() OVER (peers ORDER BY effective_pct) - 1) / count(*) OVER peers
       END AS percentile
FROM seasons
WINDOW peers AS (PARTITION BY season, shots >= 20)
