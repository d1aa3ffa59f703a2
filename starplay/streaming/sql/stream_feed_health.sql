-- Each day's fetches by what came back.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
)
SELECT fetched_at::DATE AS fetch_date, count(*) AS fetches,
       count(*) FILTER (body IS NULL) AS no_body,
       count(*) FILTER (NOT json_valid(body)) AS invalid_json,
       count(*) FILTER (len(plays) = 0) AS no_plays,
       count(*) FILTER (len(plays) > 0) AS with_plays,
       coalesce(sum(len(plays)), 0)::BIGINT AS plays
FROM documents
GROUP BY fetch_date
