-- Shots in the last five minutes of a close game, beside the shooter's other shots.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
), newest AS (
    SELECT * FROM documents
    WHERE len(plays) > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), periods AS (
    SELECT game_id, season, unnest(json_extract(doc, '$.g.pd[*]')) AS period,
           generate_subscripts(json_extract(doc, '$.g.pd[*]'), 1) AS period_no
    FROM newest
), events AS (
    SELECT game_id, season, period_no, p, unnest(plays) AS play,
           generate_subscripts(plays, 1) AS play_no
    FROM (
        SELECT *, try_cast(period ->> 'p' AS INT) AS p, json_extract(period, '$.pla[*]') AS plays
        FROM periods
    )
), checked AS (
    SELECT season, play ->> 'pid' AS player_id, play ->> 'de' AS description,
           (
               p >= 4
               AND regexp_full_match(play ->> 'cl', '0[0-4]:[0-5]\d|05:00')
               AND lag(abs(try_cast(play ->> 'hs' AS INT)::BIGINT - try_cast(play ->> 'vs' AS INT)))
                   OVER (PARTITION BY game_id ORDER BY period_no, play_no) <= 5
           ) IS TRUE AS clutch
    FROM events
)
SELECT season, player_id, count(*) FILTER (clutch) AS clutch_shots,
       count(*) FILTER (clutch AND description LIKE '%: Made%') AS clutch_made,
       clutch_made / clutch_shots AS clutch_pct,
       avg((description LIKE '%: Made%')::INT) FILTER (NOT clutch) AS other_pct
FROM checked
WHERE player_id <> '0' AND (description LIKE '%: Made%' OR description LIKE '%: Missed%')
GROUP BY season, player_id
HAVING clutch_shots > 0
