-- The points of each college, country and draft class, with its top scorer.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), members AS (
    SELECT DISTINCT player_id, background,
           if(value NOT IN ('', 'null'), value, 'unknown') AS label
    FROM (
        SELECT player_id, unnest(['college', 'country', 'draft_year']) AS background,
               unnest([college_name, country, draft_season_year]) AS value
        FROM players
    )
), totals AS (
    SELECT background, label, player_id, coalesce(sum(score), 0) AS total
    FROM members LEFT JOIN scored USING (player_id)
    GROUP BY ALL
)
SELECT background, label, count(*) AS player_count, sum(total)::BIGINT AS points,
       points / player_count AS points_per_player,
       first(player_id ORDER BY total DESC, player_id) AS top_player_id
FROM totals
GROUP BY background, label
