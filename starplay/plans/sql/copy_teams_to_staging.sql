-- The records of those files under Teams/ that hold no bad record.
WITH files AS (
    SELECT object_key,
           regexp_extract_all(regexp_replace(body, '^[^\n]*', ''), '(?:[^"\n]|"[^"]*"?)+') AS lines
    FROM csv_objects
    WHERE starts_with(object_key, 'Teams/')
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
    WHERE unclosed OR len(f) <> 8
       OR lower(f[2]) NOT IN ('true', 'false')
       OR length(f[5]) > 3
)
SELECT f[1] AS team_id, f[2]::BOOLEAN AS isnbafranchise, f[3] AS city, f[4] AS full_name,
       f[5] AS tricode, f[6] AS nickname, f[7] AS conference_name, f[8] AS division_name
FROM records ANTI JOIN rejected USING (object_key)
