-- The play files of a game other than the latest one.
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
)
SELECT object_key, f[2] AS game_code,
       first_value(object_key) OVER latest AS current_key,
       body = first_value(body) OVER latest AS identical
FROM records JOIN csv_objects USING (object_key)
WHERE record_no = 1 AND f[2] IS NOT NULL
WINDOW latest AS (PARTITION BY f[2] ORDER BY written_at DESC, object_key DESC)
QUALIFY row_number() OVER latest > 1
