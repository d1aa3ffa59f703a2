-- Each player's shooting per five-foot cell, beside everyone's shooting there.
WITH cells AS (
    SELECT player_id, floor(locx / 50)::INT AS cell_x, floor(locy / 50)::INT AS cell_y,
           count(*) AS shots, count(*) FILTER (description LIKE '%: Made%') AS made
    FROM play_by_play
    WHERE player_id <> '0' AND (description LIKE '%: Made%' OR description LIKE '%: Missed%')
      AND locx BETWEEN -250 AND 250 AND locy BETWEEN -50 AND 890
    GROUP BY ALL
)
SELECT *, made / shots AS made_pct, sum(made) OVER cell / sum(shots) OVER cell AS overall_pct,
       shots / sum(shots) OVER (PARTITION BY player_id) AS shot_share
FROM cells
WINDOW cell AS (PARTITION BY cell_x, cell_y)
