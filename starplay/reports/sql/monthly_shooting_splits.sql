-- The featured player's share of hits per month and kind of shot.
WITH outcomes AS (
    SELECT player_id, game_date,
           CASE WHEN contains(description, 'Jump shot')
               THEN contains(description, 'Jump shot: Made')::INT END AS hit_2pt,
           CASE WHEN contains(description, '3pt Shot')
               THEN contains(description, '3pt Shot: Made')::INT END AS hit_3pt,
           CASE WHEN contains(description, 'Free Throw')
               THEN (NOT contains(description, 'Missed'))::INT END AS hit_free_throw
    FROM play_by_play
)
SELECT month(game_date)::INT AS month_num, monthname(game_date) AS month_name,
       year(game_date)::INT AS game_year,
       avg(hit_2pt) AS pct_2pt, avg(hit_3pt) AS pct_3pt, avg(hit_free_throw) AS pct_free_throw
FROM outcomes JOIN players USING (player_id)
WHERE first_name || ' ' || last_name = 'Tavrin Okselund'
GROUP BY ALL
ORDER BY game_year, month_num
LIMIT 500
