-- The rows per game in the fact of season 2020, each with a key of its own.
WITH schedules AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM schedule_docs
    WHERE season = 2020
), current_schedules AS (
    SELECT league, season, json_extract(doc, '$.lscd[*].mscd.g[*]') AS games
    FROM schedules
    WHERE len(games) > 0
    QUALIFY row_number() OVER (
        PARTITION BY league, season ORDER BY fetched_at DESC, doc_id DESC
    ) = 1
), entries AS (
    SELECT league, season, unnest(games) AS entry FROM current_schedules
), fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
    WHERE season = 2020
), documents AS (
    SELECT *,
           nullif(doc ->> '$.g.gcode', '') AS game_code,
           json_extract(doc, '$.g.pd[*].pla[*]') AS plays,
           len(json_extract(doc, '$.g.pd[*]')) > len(json_extract(doc, '$.g.pd[*].pla'))
               AS is_partial
    FROM fetches
), newest AS (
    SELECT * FROM documents
    WHERE game_code IS NOT NULL AND NOT is_partial AND len(plays) > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), dates AS (
    SELECT entry ->> 'gcode' AS game_code, try_cast(entry ->> 'gdte' AS DATE) AS game_date
    FROM entries
    WHERE regexp_full_match(entry ->> 'gdte', '\d{4}-\d\d-\d\d') AND game_date IS NOT NULL
), scheduled_plays AS (
    SELECT game_code, unnest(plays) AS play
    FROM newest
    WHERE game_id IN (SELECT nullif(entry ->> 'gid', '') FROM entries)
)
SELECT game_code, game_date, count(*) AS plays, count(*) AS distinct_keys
FROM scheduled_plays JOIN dates USING (game_code)
GROUP BY ALL
