-- Each pair of event and make code, with its outcomes and first description.
WITH pairs AS (
    SELECT coalesce(event_type, '(none)') AS event_type, coalesce(make_type, '(none)') AS make_type,
           count(*) AS plays,
           count(*) FILTER (description LIKE '%: Made%') AS made,
           count(*) FILTER (description LIKE '%Missed%') AS missed,
           arg_min(description, pk_id) FILTER (description <> '') AS example
    FROM play_by_play
    GROUP BY 1, 2
)
SELECT * EXCLUDE (example), plays / sum(plays) OVER (PARTITION BY event_type) AS event_share,
       example
FROM pairs
