-- The records of those files under Schedule/ that hold no bad record.
WITH files AS (
    SELECT object_key,
           regexp_extract_all(regexp_replace(body, '^[^\n]*', ''), '(?:[^"\n]|"[^"]*"?)+') AS lines
    FROM csv_objects
    WHERE starts_with(object_key, 'Schedule/')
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
    WHERE unclosed OR len(f) <> 6
       OR f[3] IS DISTINCT FROM strftime(try_cast(f[3] AS DATE), '%Y-%m-%d')
)
SELECT f[1] AS game_id, f[2] AS game_code, f[3]::DATE AS game_date, f[4] AS arena, f[5] AS city,
       f[6] AS state
FROM records ANTI JOIN rejected USING (object_key)
