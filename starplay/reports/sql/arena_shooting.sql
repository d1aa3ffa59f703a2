-- Shooting per venue.
WITH venues AS (
    SELECT *
    FROM (
        SELECT game_code, arena, coalesce(city, '') AS city, coalesce(state, '') AS state
        FROM game_schedule
        WHERE arena <> ''
    )
    QUALIFY row_number() OVER (PARTITION BY game_code ORDER BY arena, city, state) = 1
)
SELECT arena, city, state, count(DISTINCT game_code) AS games, count(*) AS shots,
       avg((description LIKE '%: Made%')::INT) AS made_pct,
       avg((description LIKE '%: Made%')::INT) FILTER (description LIKE '%3pt Shot%') AS pct_3pt
FROM play_by_play JOIN venues USING (game_code)
WHERE description LIKE '%: Made%' OR description LIKE '%: Missed%'
GROUP BY ALL
