-- Twenty PageRank iterations over the assists in each game's newest document.
WITH RECURSIVE fetches AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM pbp_docs
), documents AS (
    SELECT *, json_extract(doc, '$.g.pd[*].pla[*]') AS plays FROM fetches
), newest AS (
    SELECT * FROM documents
    WHERE len(plays) > 0
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, doc_id DESC) = 1
), assists AS MATERIALIZED (
    SELECT play ->> 'pid' AS scorer, play ->> 'epid' AS passer
    FROM (SELECT unnest(plays) AS play FROM newest)
    WHERE (play ->> 'etype') = '1'
      AND scorer <> passer AND scorer NOT IN ('', '0') AND passer NOT IN ('', '0')
), nodes AS MATERIALIZED (
    SELECT player_id, count(*) FILTER (gave) AS assists_given,
           count(*) FILTER (NOT gave) AS assists_received, count(*) OVER () AS n
    FROM (
        SELECT passer AS player_id, true AS gave FROM assists
        UNION ALL SELECT scorer, false FROM assists
    )
    GROUP BY player_id
), scores AS (
    SELECT 0 AS step, player_id, 1 / n AS score FROM nodes
    UNION ALL (
        WITH earlier AS (
            SELECT *, sum(if(assists_received = 0, score, 0)) OVER () AS stranded
            FROM scores JOIN nodes USING (player_id)
        ), handed AS (
            SELECT passer AS player_id, sum(score / assists_received) AS amount
            FROM assists JOIN earlier ON player_id = scorer
            GROUP BY passer
        )
        SELECT step + 1, player_id, 0.15 / n + 0.85 * (coalesce(amount, 0) + stranded / n)
        FROM earlier LEFT JOIN handed USING (player_id)
        WHERE step < 20
    )
)
SELECT player_id, assists_given, assists_received, score
FROM scores JOIN nodes USING (player_id)
WHERE step = 20
