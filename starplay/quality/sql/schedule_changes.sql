-- The games that differ between successive readable schedules of a league and season.
WITH schedules AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM schedule_docs
), readable AS (
    SELECT doc_id, json_extract(doc, '$.lscd[*].mscd.g[*]') AS games,
           lag(doc_id) OVER fetches AS previous_id, lead(doc_id) OVER fetches AS next_id
    FROM schedules
    WHERE len(games) > 0
    WINDOW fetches AS (PARTITION BY league, season ORDER BY fetched_at, doc_id)
), listed AS (
    SELECT doc_id, previous_id, next_id, entry ->> 'gid' AS game_id,
           nullif(entry ->> 'gcode', '') AS code, nullif(entry ->> 'gdte', '') AS day,
           nullif(entry ->> 'an', '') AS arena, nullif(entry ->> 'ac', '') AS city,
           nullif(entry ->> 'as', '') AS state
    FROM (SELECT *, unnest(games) AS entry, generate_subscripts(games, 1) AS entry_no FROM readable)
    WHERE game_id <> ''
    QUALIFY row_number() OVER (PARTITION BY doc_id, game_id ORDER BY entry_no DESC) = 1
)
SELECT coalesce(later.doc_id, earlier.next_id) AS doc_id,
       coalesce(later.game_id, earlier.game_id) AS game_id,
       CASE
           WHEN earlier.game_id IS NULL THEN 'added'
           WHEN later.game_id IS NULL THEN 'removed'
           WHEN [earlier.code, earlier.day] IS DISTINCT FROM [later.code, later.day]
               THEN 'rescheduled'
           WHEN [earlier.arena, earlier.city, earlier.state]
               IS DISTINCT FROM [later.arena, later.city, later.state] THEN 'relocated'
       END AS change_kind,
       earlier.day AS old_date, later.day AS new_date,
       earlier.arena AS old_arena, later.arena AS new_arena
FROM (FROM listed WHERE next_id IS NOT NULL) AS earlier
FULL JOIN (FROM listed WHERE previous_id IS NOT NULL) AS later
    ON later.doc_id = earlier.next_id AND later.game_id = earlier.game_id
WHERE change_kind IS NOT NULL
