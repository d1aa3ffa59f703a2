-- The entries of each newest readable team list.
WITH rosters AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM roster_docs
    WHERE kind = 'teams'
), newest AS (
    SELECT league, season, json_extract(doc, '$.league.standard[*]') AS entries
    FROM rosters
    WHERE len(entries) > 0
    QUALIFY row_number() OVER (
        PARTITION BY league, season ORDER BY fetched_at DESC, doc_id DESC
    ) = 1
)
SELECT league, season,
       nullif(entry ->> 'teamId', '') AS team_id,
       try_cast(entry ->> 'isNBAFranchise' AS BOOLEAN) AS isnbafranchise,
       nullif(entry ->> 'city', '') AS city,
       nullif(entry ->> 'fullName', '') AS full_name,
       nullif(entry ->> 'tricode', '') AS tricode,
       nullif(entry ->> 'nickname', '') AS nickname,
       nullif(entry ->> 'confName', '') AS conference_name,
       nullif(entry ->> 'divName', '') AS division_name
FROM (SELECT league, season, unnest(entries) AS entry FROM newest)
