-- The plays in the newest readable document of each scheduled game.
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
), fetches AS (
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
    WHERE game_code IS NOT NULL AND NOT is_partial AND len(plays) > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT game_id,
       nullif(play ->> 'de', '') AS description,
       game_code,
       nullif(play ->> 'etype', '') AS event_type,
       CASE WHEN json_type(play, 'locX') LIKE '%INT'
           THEN try_cast(play ->> 'locX' AS INT) END AS locx,
       CASE WHEN json_type(play, 'locY') LIKE '%INT'
           THEN try_cast(play ->> 'locY' AS INT) END AS locy,
       nullif(play ->> 'mtype', '') AS make_type,
       nullif(play ->> 'pid', '') AS player_id,
       nullif(play ->> 'tid', '') AS team_id
FROM (SELECT game_id, game_code, unnest(plays) AS play FROM newest)
WHERE game_id IN (SELECT nullif(entry ->> 'gid', '') FROM entries)
