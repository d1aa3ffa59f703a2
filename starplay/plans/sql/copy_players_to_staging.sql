-- The records of those files under Players/ that hold no bad record.
WITH files AS (
    SELECT object_key,
           regexp_extract_all(regexp_replace(body, '^[^\n]*', ''), '(?:[^"\n]|"[^"]*"?)+') AS lines
    FROM csv_objects
    WHERE starts_with(object_key, 'Players/')
), records AS (
    SELECT object_key, record_no, len(string_split(line, '"')) % 2 = 0 AS unclosed,
           list_transform(
               regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1),
               lambda text: nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')
           ) AS f
    FROM (
        SELECT object_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
        FROM files
    )
), rejected AS (
    SELECT object_key FROM records
    WHERE unclosed OR len(f) <> 17
)
SELECT f[1] AS first_name, f[2] AS last_name, f[3] AS player_id, f[4] AS team_id, f[5] AS jersey,
       f[6] AS isactive, f[7] AS position, f[8] AS height_feet, f[9] AS height_inches,
       f[10] AS weight_pound, f[11] AS date_of_birth, f[12] AS college_name, f[13] AS country,
       f[14] AS draft_team_id, f[15] AS draft_pick_num, f[16] AS draft_round,
       f[17] AS draft_season_year
FROM records ANTI JOIN rejected USING (object_key)
