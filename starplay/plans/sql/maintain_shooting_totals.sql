-- Monthly shot totals, computed afresh from the fact merged with the delivery.
WITH dates AS (
    SELECT game_code, max(game_date) AS game_date FROM staging_schedule GROUP BY ALL
), delivered AS (
    SELECT game_code, game_date, description, event_type, locx, locy, make_type, player_id, team_id
    FROM staging_pbp JOIN dates USING (game_code)
    WHERE game_date IS NOT NULL
), merged AS (
    SELECT * EXCLUDE (pk_id) FROM play_by_play ANTI JOIN delivered USING (game_code)
    UNION ALL FROM delivered
)
SELECT player_id, date_trunc('month', game_date)::DATE AS month_start,
       count(*) AS shots, count(*) FILTER (description LIKE '%: Made%') AS made
FROM merged
WHERE player_id <> '0' AND (description LIKE '%: Made%' OR description LIKE '%: Missed%')
GROUP BY ALL
