-- The scheduled games of which no fetch holds the last play.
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
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
), scheduled AS (
    SELECT DISTINCT league, season, entry ->> 'gid' AS game_id FROM entries WHERE game_id <> ''
)
SELECT scheduled.league, scheduled.season, game_id,
       CASE
           WHEN count(doc_id) = 0 THEN 'never_fetched'
           WHEN max(len(plays)) > 0 THEN 'unfinished'
           ELSE 'no_plays'
       END AS status,
       count(doc_id) AS fetches, max(fetched_at) AS last_fetched_at
FROM scheduled LEFT JOIN documents USING (game_id)
GROUP BY 1, 2, 3
HAVING 0 = count(*) FILTER (
    list_contains(json_extract_string(doc, '$.g.pd[*].pla[*].de'), 'Game End')
)
