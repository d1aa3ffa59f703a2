-- The greatest staged row per game_code, or else the greatest stored one.
WITH reduced AS (
    SELECT *
    FROM (
        SELECT *, false AS is_new FROM game_schedule
        UNION ALL SELECT * EXCLUDE (game_id), true FROM staging_schedule
    )
    WHERE game_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_new, game_code
        ORDER BY game_date DESC NULLS LAST, arena DESC NULLS LAST, city DESC NULLS LAST,
                 state DESC NULLS LAST
    )
), stored AS (
    SELECT * EXCLUDE (is_new) FROM reduced WHERE NOT is_new
), staged AS (
    SELECT * EXCLUDE (is_new) FROM reduced WHERE is_new
)
SELECT *, 'inserted' AS outcome FROM staged ANTI JOIN stored USING (game_code)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN staged USING (game_code)
UNION ALL SELECT *, 'unchanged' FROM (FROM staged INTERSECT FROM stored)
UNION ALL SELECT *, 'updated'
FROM (FROM staged EXCEPT FROM stored) SEMI JOIN stored USING (game_code)
