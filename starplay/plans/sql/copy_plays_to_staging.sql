-- The records of those files under PlayByPlay/ that hold no bad record.
WITH files AS (
    SELECT object_key,
           regexp_extract_all(regexp_replace(body, '^[^\n]*', ''), '(?:[^"\n]|"[^"]*"?)+') AS lines
    FROM csv_objects
    WHERE starts_with(object_key, 'PlayByPlay/')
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
       OR f[4] IS NOT NULL
           AND try_cast(regexp_extract(f[4], '^([+-]?\d+)(\.0)?$', 1) AS INT) IS NULL
       OR f[5] IS NOT NULL
           AND try_cast(regexp_extract(f[5], '^([+-]?\d+)(\.0)?$', 1) AS INT) IS NULL
)
SELECT f[1] AS description, f[2] AS game_code, f[3] AS event_type, f[4]::DOUBLE::INT AS locx,
       f[5]::DOUBLE::INT AS locy, f[6] AS make_type, f[7] AS player_id, f[8] AS team_id
FROM records ANTI JOIN rejected USING (object_key)
