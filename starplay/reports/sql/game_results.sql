-- The points and the winner of each game of exactly two teams.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), games AS (
    SELECT game_code, game_date, min(team_id) AS team_a, max(team_id) AS team_b
    FROM play_by_play
    WHERE team_id <> '0'
    GROUP BY ALL HAVING count(DISTINCT team_id) = 2
)
SELECT game_code, game_date, team_a, team_b,
       sum(score) FILTER (team_id = team_a)::BIGINT AS points_a,
       sum(score) FILTER (team_id = team_b)::BIGINT AS points_b,
       CASE sign(points_a - points_b) WHEN 1 THEN team_a WHEN -1 THEN team_b END AS winner_id
FROM scored JOIN games USING (game_code, game_date)
GROUP BY game_code, game_date, team_a, team_b
