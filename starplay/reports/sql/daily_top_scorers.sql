-- Each day's three best performances, and whether they beat all of the player's earlier ones.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), performances AS (
    SELECT game_date, game_code, player_id, sum(score)::BIGINT AS points
    FROM scored
    WHERE player_id <> '0'
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY game_date ORDER BY points DESC)::INT AS place,
       NOT EXISTS (
           FROM performances AS earlier
           WHERE earlier.player_id = this.player_id
             AND earlier.game_date < this.game_date
             AND earlier.points >= this.points
       ) AS is_career_high
FROM performances AS this
WHERE points > 0
QUALIFY place <= 3
