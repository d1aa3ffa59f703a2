-- The periods in which successive roster fetches list a player under one team.
WITH rosters AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM roster_docs
    WHERE kind = 'players'
), sightings AS (
    SELECT entry ->> 'personId' AS player_id, fetched_at,
           max(nullif(entry ->> 'teamId', '')) AS team_id
    FROM (
        SELECT fetched_at, unnest(json_extract(doc, '$.league.standard[*]')) AS entry FROM rosters
    )
    WHERE player_id <> ''
    GROUP BY ALL
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY player_id ORDER BY fetched_at)
           - row_number() OVER (PARTITION BY player_id, team_id ORDER BY fetched_at) AS island
    FROM sightings
)
SELECT player_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY player_id ORDER BY min(fetched_at)) AS valid_to,
       team_id, count(*) AS sightings
FROM islands
GROUP BY player_id, team_id, island
