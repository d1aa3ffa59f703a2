-- The numbered plays of each game's newest document that has a code and a play.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *,
           nullif(doc ->> '$.g.gcode', '') AS game_code,
           json_extract(doc, '$.g.pd[*].pla[*]') AS plays,
           len(json_extract(doc, '$.g.pd[*]')) > len(json_extract(doc, '$.g.pd[*].pla'))
               AS is_partial
    FROM fetches
), newest AS (
    SELECT * FROM documents
    WHERE game_code IS NOT NULL AND len(plays) > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), periods AS (
    SELECT game_id, season, doc_id, is_partial, game_code,
           json_extract(unnest(json_extract(doc, '$.g.pd[*]')), '$.pla[*]') AS plays,
           generate_subscripts(json_extract(doc, '$.g.pd[*]'), 1)::INT AS period_no
    FROM newest
)
SELECT game_id, season, doc_id, period_no, play_no, is_partial, game_code,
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
    SELECT * EXCLUDE (plays), unnest(plays) AS play, generate_subscripts(plays, 1)::INT AS play_no
    FROM periods
)
