-- Shots on the court per season and whole foot from the rim, and what they bring.
SELECT (year(game_date) - (month(game_date) < 9)::INT)::INT AS season,
       floor(sqrt(locx * locx + locy * locy) / 10)::INT AS feet,
       count(*) AS shots,
       avg((description LIKE '%: Made%')::INT) AS made_pct,
       avg(CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END) AS points_per_shot
FROM play_by_play
WHERE (description LIKE '%: Made%' OR description LIKE '%: Missed%')
  AND locx BETWEEN -250 AND 250 AND locy BETWEEN -50 AND 890
GROUP BY ALL
