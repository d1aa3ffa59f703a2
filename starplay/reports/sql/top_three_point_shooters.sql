-- The five players with the most three-point attempts, and the five with the most makes.
WITH totals AS (
    SELECT player_id, count(*) AS attempts,
           count(*) FILTER (contains(description, '3pt Shot: Made')) AS made
    FROM play_by_play
    WHERE player_id <> '0' AND contains(description, '3pt Shot')
    GROUP BY ALL
), ranked AS (
    SELECT *, 'attempts' AS ranking,
           row_number() OVER (ORDER BY attempts DESC, made DESC, player_id) AS place
    FROM totals
    UNION ALL
    SELECT *, 'made', row_number() OVER (ORDER BY made DESC, attempts DESC, player_id) FROM totals
), names AS (
    SELECT player_id, min(first_name || ' ' || last_name) AS full_name FROM players GROUP BY ALL
)
SELECT ranking, place::INT AS place, player_id, full_name, attempts, made
FROM ranked LEFT JOIN names USING (player_id)
WHERE place <= 5
