-- The entries of each league's and season's newest readable schedule.
WITH schedules AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM schedule_docs
), current_schedules AS (
    SELECT league, season, json_extract(doc, '$.lscd[*].mscd.g[*]') AS games
    FROM schedules
    WHERE len(games) > 0
    QUALIFY row_number() OVER (
        PARTITION BY league, season ORDER BY fetched_at DESC, doc_id DESC
    ) = 1
), entries AS (
    SELECT league, season, unnest(games) AS entry FROM current_schedules
)
SELECT league, season,
       nullif(entry ->> 'gid', '') AS game_id,
       nullif(entry ->> 'gcode', '') AS game_code,
       nullif(entry ->> 'gdte', '') AS game_date,
       nullif(entry ->> 'an', '') AS arena,
       nullif(entry ->> 'ac', '') AS city,
       nullif(entry ->> 'as', '') AS state
FROM entries
