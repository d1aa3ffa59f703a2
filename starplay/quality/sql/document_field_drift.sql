-- Per season and key, the plays in which it has a value, is null or is absent.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
), objects AS (
    SELECT * FROM (SELECT season, unnest(plays) AS play FROM documents)
    WHERE json_type(play) = 'OBJECT'
), needed AS (
    SELECT unnest(['de', 'etype', 'locX', 'locY', 'mtype', 'pid', 'tid']) AS field_name
), fields AS (
    FROM needed UNION SELECT unnest(json_keys(play)) FROM objects
), cells AS (
    SELECT season, play, unnest((SELECT list(field_name) FROM fields)) AS field_name FROM objects
)
SELECT season, field_name, count(*) AS plays,
       count(*) FILTER (kind <> 'NULL') AS with_value,
       count(*) FILTER (kind = 'NULL') AS with_null,
       count(*) FILTER (kind IS NULL) AS without_key,
       field_name IN (FROM needed) AS needed
FROM (SELECT *, json_type(play, '/' || field_name) AS kind FROM cells)
GROUP BY season, field_name
