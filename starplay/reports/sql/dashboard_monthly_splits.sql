-- Every player's attempts and hits per month and kind of shot.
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
SELECT player_id, date_trunc('month', game_date)::DATE AS month_start,
       count(hit_2pt) AS attempts_2pt,
       count(*) FILTER (hit_2pt = 1) AS made_2pt,
       avg(hit_2pt) AS pct_2pt,
       count(hit_3pt) AS attempts_3pt,
       count(*) FILTER (hit_3pt = 1) AS made_3pt,
       avg(hit_3pt) AS pct_3pt,
       count(hit_free_throw) AS attempts_free_throw,
       count(*) FILTER (hit_free_throw = 1) AS made_free_throw,
       avg(hit_free_throw) AS pct_free_throw
FROM outcomes
WHERE player_id <> '0'
GROUP BY ALL
