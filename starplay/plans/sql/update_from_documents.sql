-- The dated games that have a readable document with a last play, and the plays of the newest.
WITH schedules AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM schedule_docs
), current_schedules AS (
    SELECT json_extract(doc, '$.lscd[*].mscd.g[*]') AS games
    FROM schedules
    WHERE len(games) > 0
    QUALIFY row_number() OVER (
        PARTITION BY league, season ORDER BY fetched_at DESC, doc_id DESC
    ) = 1
), entries AS (
    SELECT nullif(entry ->> 'gid', '') AS game_id,
           nullif(entry ->> 'gcode', '') AS game_code,
           max(try_cast(regexp_extract(entry ->> 'gdte', '^\d{4}-\d{2}-\d{2}$') AS DATE))
               OVER (PARTITION BY game_code) AS game_date
    FROM (SELECT unnest(games) AS entry FROM current_schedules)
), superseded AS (
    SELECT entry ->> 'gid' AS game_id, entry ->> 'gcode' AS code
    FROM (SELECT unnest(json_extract(doc, '$.lscd[*].mscd.g[*]')) AS entry FROM schedules)
    WHERE code <> '' AND code NOT IN (SELECT game_code FROM entries WHERE game_code || game_id <> '')
), fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), finished AS (
    SELECT *, doc ->> '$.g.gcode' AS own_code
    FROM fetches
    WHERE len(json_extract(doc, '$.g.pd[*]')) = len(json_extract(doc, '$.g.pd[*].pla'))
      AND list_contains(json_extract_string(doc, '$.g.pd[*].pla[*].de'), 'Game End')
)
SELECT game_code, game_date, len(json_extract(doc, '$.g.pd[*].pla[*]')) AS plays
FROM finished JOIN entries USING (game_id)
WHERE game_date IS NOT NULL AND game_code IS NOT NULL
  AND (own_code = game_code
       OR own_code IN (SELECT code FROM superseded WHERE superseded.game_id = entries.game_id))
QUALIFY row_number() OVER (PARTITION BY game_code ORDER BY fetched_at DESC, doc_id DESC) = 1
