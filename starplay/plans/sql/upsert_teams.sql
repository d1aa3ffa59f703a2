-- The greatest staged row per team_id, or else the greatest stored one.
WITH reduced AS (
    SELECT *
    FROM (SELECT *, false AS is_new FROM teams UNION ALL SELECT *, true FROM staging_teams)
    WHERE team_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_new, team_id
        ORDER BY isnbafranchise DESC NULLS LAST, city DESC NULLS LAST, full_name DESC NULLS LAST,
                 tricode DESC NULLS LAST, nickname DESC NULLS LAST,
                 conference_name DESC NULLS LAST, division_name DESC NULLS LAST
    )
), stored AS (
    SELECT * EXCLUDE (is_new) FROM reduced WHERE NOT is_new
), staged AS (
    SELECT * EXCLUDE (is_new) FROM reduced WHERE is_new
)
SELECT *, 'inserted' AS outcome FROM staged ANTI JOIN stored USING (team_id)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN staged USING (team_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM staged INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM staged EXCEPT FROM stored) SEMI JOIN stored USING (team_id)
