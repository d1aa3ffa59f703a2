-- The last play of each game's newest document that has one.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
), newest AS (
    SELECT * FROM documents
    WHERE len(plays) > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT game_id, doc_id, fetched_at, len(plays) AS plays,
       try_cast(
           list_filter(
               json_extract(doc, '$.g.pd[*]'), lambda period: json_array_length(period, 'pla') > 0
           )[-1] ->> 'p' AS INT
       ) AS period_no,
       plays[-1] ->> 'cl' AS clock,
       try_cast(plays[-1] ->> 'hs' AS INT) AS home_score,
       try_cast(plays[-1] ->> 'vs' AS INT) AS visitor_score,
       list_contains(json_extract_string(doc, '$.g.pd[*].pla[*].de'), 'Game End') AS finished
FROM newest
