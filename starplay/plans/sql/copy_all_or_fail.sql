-- Each table with a bad record fails one run, and the next run loads its other files.
WITH targets(step, table_name, folder, width) AS (
    VALUES (1, 'staging_pbp', 'PlayByPlay/', 8), (2, 'staging_players', 'Players/', 17),
           (3, 'staging_teams', 'Teams/', 8), (4, 'staging_schedule', 'Schedule/', 6)
), files AS (
    SELECT *,
           regexp_extract_all(regexp_replace(body, '^[^\n]*', ''), '(?:[^"\n]|"[^"]*"?)+') AS lines
    FROM csv_objects JOIN targets ON starts_with(object_key, folder)
), records AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1),
               lambda text: nullif(if(text[1] = '"', replace(text[2:-2], '""', '"'), text), '')
           ) AS f
    FROM (
        SELECT step, width, object_key, unnest(lines) AS line,
               generate_subscripts(lines, 1)::INT AS record_no
        FROM files
    )
), checked AS (
    SELECT *,
           coalesce(len(string_split(line, '"')) % 2 = 0 OR len(f) <> width OR CASE step
               WHEN 1 THEN len(list_filter(f[4:5], lambda text: text IS NOT NULL
                   AND try_cast(regexp_extract(text, '^([+-]?\d+)(\.0)?$', 1) AS INT) IS NULL)) > 0
               WHEN 3 THEN lower(f[2]) NOT IN ('true', 'false') OR length(f[5]) > 3
               WHEN 4 THEN f[3] IS DISTINCT FROM strftime(try_cast(f[3] AS DATE), '%Y-%m-%d')
           END, false) AS bad
    FROM records
), sources AS (
    SELECT step, table_name, count(*) FILTER (bad) AS faults,
           min((object_key, record_no)) FILTER (bad) AS first_fault,
           count(object_key) FILTER (
               object_key NOT IN (SELECT object_key FROM checked WHERE bad)
           ) AS sound_rows,
           1 + count(*) FILTER (faults > 0) OVER (ORDER BY step) AS loaded_in
    FROM targets LEFT JOIN checked USING (step)
    GROUP BY step, table_name
), runs AS (
    SELECT unnest(generate_series(1, max(loaded_in)))::INT AS run_no FROM sources
)
SELECT run_no, table_name,
       CASE
           WHEN run_no > loaded_in THEN 'kept'
           WHEN run_no = loaded_in THEN 'loaded'
           WHEN run_no = loaded_in - 1 AND faults > 0 THEN 'failed'
           ELSE 'not_reached'
       END AS status,
       if(run_no >= loaded_in, sound_rows, 0) AS stored_rows,
       if(status = 'failed', faults, NULL) AS bad_records,
       if(status = 'failed', first_fault[1], NULL) AS object_key,
       if(status = 'failed', first_fault[2], NULL) AS record_no
FROM runs, sources
