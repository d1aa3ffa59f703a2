-- The five most efficient jump shooters in each distance band.
WITH totals AS (
    SELECT CASE WHEN reach <= 125 THEN 10 WHEN reach < 175 THEN 15 ELSE 20 END AS band_feet,
           player_id,
           count(*) AS attempts, count(*) FILTER (contains(description, 'Jump shot: Made')) AS made
    FROM (SELECT *, sqrt(locx::DOUBLE * locx + locy::DOUBLE * locy) AS reach FROM play_by_play)
    WHERE player_id <> '0' AND contains(description, 'Jump shot') AND reach BETWEEN 75 AND 225
    GROUP BY ALL
), names AS (
    SELECT player_id, min(first_name || ' ' || last_name) AS full_name FROM players GROUP BY ALL
)
SELECT band_feet,
       row_number() OVER (
           PARTITION BY band_feet ORDER BY made / attempts DESC, attempts DESC, player_id
       )::INT AS place,
       player_id, full_name, attempts, made, made / attempts AS efficiency
FROM totals LEFT JOIN names USING (player_id)
QUALIFY place <= 5
