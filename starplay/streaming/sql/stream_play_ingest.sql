-- The numbered plays of every document that has a game code.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
)
SELECT doc_id, game_id, play_no, game_code,
       play ->> 'de' AS description,
       play ->> 'etype' AS event_type,
       CASE WHEN json_type(play, 'locX') LIKE '%INT'
           THEN try_cast(play ->> 'locX' AS INT) END AS locx,
       CASE WHEN json_type(play, 'locY') LIKE '%INT'
           THEN try_cast(play ->> 'locY' AS INT) END AS locy,
       play ->> 'mtype' AS make_type,
       play ->> 'pid' AS player_id,
       play ->> 'tid' AS team_id
FROM (
    SELECT doc_id, game_id, game_code,
           unnest(plays) AS play, generate_subscripts(plays, 1)::INT AS play_no
    FROM (SELECT *, doc ->> '$.g.gcode' AS game_code FROM documents)
    WHERE game_code <> ''
)
