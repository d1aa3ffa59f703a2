-- Per game, the plays of its newest document that cannot follow the plays before them.
WITH fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), newest AS (
    SELECT game_id, doc_id, json_extract(doc, '$.g.pd[*]') AS periods
    FROM fetches
    WHERE len(json_extract(doc, '$.g.pd[*].pla[*]')) > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), periods AS (
    SELECT game_id, doc_id, generate_subscripts(periods, 1) AS period_no,
           json_extract(unnest(periods), '$.pla[*]') AS plays
    FROM newest
), plays AS (
    SELECT game_id, doc_id, period_no, generate_subscripts(plays, 1) AS play_no, unnest(plays) AS p
    FROM periods
), typed AS (
    SELECT *,
           CASE WHEN json_type(p, 'evt') LIKE '%INT' THEN try_cast(p ->> 'evt' AS INT) END AS evt,
           CASE WHEN json_type(p, 'hs') LIKE '%INT' THEN try_cast(p ->> 'hs' AS INT) END AS hs,
           CASE WHEN json_type(p, 'vs') LIKE '%INT' THEN try_cast(p ->> 'vs' AS INT) END AS vs,
           CASE WHEN (p ->> 'cl') SIMILAR TO '[0-9]{2}:[0-5][0-9]' THEN p ->> 'cl' END AS cl
    FROM plays
), steps AS (
    SELECT *,
           evt <= lag(evt IGNORE NULLS) OVER game AS repeats,
           cl > lag(cl IGNORE NULLS) OVER period AS reverses,
           coalesce(hs::BIGINT - lag(hs IGNORE NULLS) OVER game, 0) AS home_gain,
           coalesce(vs::BIGINT - lag(vs IGNORE NULLS) OVER game, 0) AS visitor_gain
    FROM typed
    WINDOW game AS (PARTITION BY game_id ORDER BY period_no, play_no),
           period AS (PARTITION BY game_id, period_no ORDER BY play_no)
)
SELECT game_id, doc_id,
       count(*) AS plays,
       count(*) FILTER (repeats) AS number_repeats,
       count(*) FILTER (reverses) AS clock_reversals,
       count(*) FILTER (home_gain < 0 OR visitor_gain < 0) AS score_drops,
       count(*) FILTER (greatest(home_gain, 0) + greatest(visitor_gain, 0) > 3) AS score_leaps
FROM steps
GROUP BY game_id, doc_id
HAVING number_repeats + clock_reversals + score_drops + score_leaps > 0
