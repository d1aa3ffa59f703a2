-- The plays that successive documents of a game share, add and remove.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
), usable AS (
    SELECT doc_id, game_id, plays, lag(doc_id) OVER fetches AS previous_doc_id,
           lead(doc_id) OVER fetches AS next_doc_id, lag(len(plays)) OVER fetches AS plays_before
    FROM documents
    WHERE len(plays) > 0
    WINDOW fetches AS (PARTITION BY game_id ORDER BY fetched_at, doc_id)
), contents AS (
    SELECT doc_id, next_doc_id,
           json_extract_string(play, ['de', 'etype', 'locX', 'locY', 'mtype', 'pid', 'tid'])
               AS content
    FROM (SELECT doc_id, next_doc_id, unnest(plays) AS play FROM usable)
), matched AS (
    SELECT doc_id, count(*) AS matches
    FROM (
        SELECT doc_id, content FROM contents INTERSECT ALL SELECT next_doc_id, content FROM contents
    )
    GROUP BY doc_id
)
SELECT doc_id, game_id, previous_doc_id, coalesce(matches, 0) AS unchanged,
       len(plays) - unchanged AS added, plays_before - unchanged AS removed
FROM usable LEFT JOIN matched USING (doc_id)
WHERE previous_doc_id IS NOT NULL
