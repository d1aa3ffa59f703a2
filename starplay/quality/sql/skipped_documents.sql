-- Each faulty play document with its first fault.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *,
           nullif(doc ->> '$.g.gcode', '') AS game_code,
           json_extract(doc, '$.g.pd[*].pla[*]') AS plays,
           len(json_extract(doc, '$.g.pd[*]')) > len(json_extract(doc, '$.g.pd[*].pla'))
               AS is_partial
    FROM fetches
), checked AS (
    SELECT doc_id, game_id,
           CASE
               WHEN body IS NULL THEN 'no_body'
               WHEN NOT json_valid(body) THEN 'invalid_json'
               WHEN game_code IS NULL THEN 'no_game_code'
               WHEN is_partial THEN 'period_without_pla'
               WHEN len(plays) = 0 THEN 'no_plays'
           END AS reason
    FROM documents
)
SELECT *, game_id IN (SELECT game_id FROM checked WHERE reason IS NULL) AS has_good_copy
FROM checked
WHERE reason IS NOT NULL
