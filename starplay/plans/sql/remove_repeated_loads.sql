-- How often each game was loaded, and what remains of it after the repair.
WITH numbered AS (
    SELECT pk_id, game_code, game_date,
           count(*) OVER equal_plays AS size,
           row_number() OVER (equal_plays ORDER BY pk_id) AS copy_no
    FROM play_by_play
    WINDOW equal_plays AS (
        PARTITION BY game_code, game_date,
                     description, event_type, locx, locy, make_type, player_id, team_id
    )
), games AS (
    SELECT game_code, game_date, list_reduce(list(DISTINCT size), lambda a, b: gcd(a, b)) AS copies
    FROM numbered GROUP BY game_code, game_date
)
SELECT game_code, game_date, copies, count(*) AS rows_before,
       count(*) FILTER (copy_no * copies <= size) AS rows_after,
       max(pk_id) FILTER (copy_no * copies <= size) AS last_pk_id
FROM numbered JOIN games USING (game_code, game_date)
GROUP BY ALL
