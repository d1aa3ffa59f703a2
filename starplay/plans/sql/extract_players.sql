-- The entries of each newest readable player list, with blank text as the word null.
WITH rosters AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM roster_docs
    WHERE kind = 'players'
), newest AS (
    SELECT league, season, json_extract(doc, '$.league.standard[*]') AS entries
    FROM rosters
    WHERE len(entries) > 0
    QUALIFY row_number() OVER (
        PARTITION BY league, season ORDER BY fetched_at DESC, doc_id DESC
    ) = 1
), fields AS (
    SELECT league, season,
           list_transform(
               json_extract_string(entry, [
                   '$.firstName', '$.lastName', '$.personId', '$.teamId', '$.jersey',
                   '$.isActive', '$.pos', '$.heightFeet', '$.heightInches', '$.weightPounds',
                   '$.dateOfBirthUTC', '$.collegeName', '$.country', '$.draft.teamId',
                   '$.draft.pickNum', '$.draft.roundNum', '$.draft.seasonYear'
               ]),
               lambda text: if(regexp_full_match(text, '[\pZ\t-\r\x{85}]*'), 'null', text)
           ) AS f
    FROM (SELECT league, season, unnest(entries) AS entry FROM newest)
)
SELECT league, season, f[1] AS first_name, f[2] AS last_name, f[3] AS player_id, f[4] AS team_id,
       f[5] AS jersey,
       CASE f[6] WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE f[6] END AS isactive,
       f[7] AS position, f[8] AS height_feet, f[9] AS height_inches, f[10] AS weight_pound,
       f[11] AS date_of_birth, f[12] AS college_name, f[13] AS country, f[14] AS draft_team_id,
       f[15] AS draft_pick_num, f[16] AS draft_round, f[17] AS draft_season_year
FROM fields
