-- Each season's five players with the most threes and the most jump shots made.
WITH totals AS (
    SELECT (year(game_date) - (month(game_date) < 9)::INT)::INT AS season, shot_kind, player_id,
           count(*) AS attempts, count(*) FILTER (contains(description, phrase || ': Made')) AS made
    FROM play_by_play
    JOIN (VALUES ('3pt', '3pt Shot'), ('2pt', 'Jump shot')) AS kinds (shot_kind, phrase)
        ON contains(description, phrase)
    WHERE player_id <> '0'
    GROUP BY ALL
)
SELECT season, shot_kind,
       row_number() OVER (
           PARTITION BY season, shot_kind ORDER BY made DESC, attempts DESC, player_id
       )::INT AS place,
       player_id, attempts, made
FROM totals
QUALIFY place <= 5
