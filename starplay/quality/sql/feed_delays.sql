-- Per league and season, how soon after the start of their day the dated games were complete.
WITH schedules AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM schedule_docs
), current_schedules AS (
    SELECT league, season, json_extract(doc, '$.lscd[*].mscd.g[*]') AS games
    FROM schedules
    WHERE len(games) > 0
    QUALIFY rank() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, doc_id DESC) = 1
), games AS (
    SELECT league, season, entry ->> 'gid' AS game_id,
           max(try_cast(entry ->> 'gdte' AS DATE)) AS game_date
    FROM (SELECT league, season, unnest(games) AS entry FROM current_schedules)
    WHERE game_id <> '' AND (entry ->> 'gdte') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
    GROUP BY ALL
), fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), completions AS (
    SELECT game_id, min(fetched_at) AS complete_at
    FROM fetches
    WHERE list_contains(json_extract_string(doc, '$.g.pd[*].pla[*].de'), 'Game End')
    GROUP BY game_id
), delays AS (
    SELECT *, (epoch_us(complete_at) - epoch_us(game_date::TIMESTAMP)) / 3.6e9 AS hours
    FROM games LEFT JOIN completions USING (game_id)
    WHERE game_date IS NOT NULL
)
SELECT league, season,
       count(*) AS games, count(hours) AS complete, count(*) FILTER (hours <= 31) AS in_time,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM delays
GROUP BY league, season
