-- Each version of each play once.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
)
SELECT DISTINCT game_id,
       CASE WHEN json_type(play, 'evt') LIKE '%INT'
           THEN try_cast(play ->> 'evt' AS INT) END AS event_no,
       play ->> 'de' AS description,
       play ->> 'etype' AS event_type,
       CASE WHEN json_type(play, 'locX') LIKE '%INT'
           THEN try_cast(play ->> 'locX' AS INT) END AS locx,
       CASE WHEN json_type(play, 'locY') LIKE '%INT'
           THEN try_cast(play ->> 'locY' AS INT) END AS locy,
       play ->> 'mtype' AS make_type,
       play ->> 'pid' AS player_id,
       play ->> 'tid' AS team_id
FROM (SELECT game_id, unnest(plays) AS play FROM documents)
