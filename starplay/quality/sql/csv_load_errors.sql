-- Each bad CSV record with the first reason that applies.
WITH files AS (
    SELECT object_key,
           regexp_extract_all(regexp_replace(body, '^[^\n]*', ''), '(?:[^"\n]|"[^"]*"?)+') AS lines
    FROM csv_objects
    WHERE regexp_matches(object_key, '^(PlayByPlay|Schedule|Players|Teams)/')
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
SELECT object_key, record_no::INT AS record_no,
       CASE
           WHEN unclosed
               OR len(f) <> CASE folder WHEN 'Schedule' THEN 6 WHEN 'Players' THEN 17 ELSE 8 END
               THEN 'field_count'
           WHEN folder = 'PlayByPlay' AND f[4] IS NOT NULL
               AND try_cast(regexp_extract(f[4], '^([+-]?\d+)(\.0)?$', 1) AS INT) IS NULL
               THEN 'integer'
           WHEN folder = 'PlayByPlay' AND f[5] IS NOT NULL
               AND try_cast(regexp_extract(f[5], '^([+-]?\d+)(\.0)?$', 1) AS INT) IS NULL
               THEN 'integer'
           WHEN folder = 'Schedule'
               AND f[3] IS DISTINCT FROM strftime(try_cast(f[3] AS DATE), '%Y-%m-%d')
               THEN 'date'
           WHEN folder = 'Teams'
               AND lower(f[2]) NOT IN ('true', 'false')
               THEN 'boolean'
           WHEN folder = 'Teams'
               AND length(f[5]) > 3
               THEN 'length'
       END AS reason
FROM (SELECT *, split_part(object_key, '/', 1) AS folder FROM records)
WHERE reason IS NOT NULL
