-- The greatest staged row per player_id, or else the greatest stored one.
WITH reduced AS (
    SELECT *
    FROM (SELECT *, false AS is_new FROM players UNION ALL SELECT *, true FROM staging_players)
    WHERE player_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_new, player_id
        ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, team_id DESC NULLS LAST,
                 jersey DESC NULLS LAST, isactive DESC NULLS LAST, position DESC NULLS LAST,
                 height_feet DESC NULLS LAST, height_inches DESC NULLS LAST,
                 weight_pound DESC NULLS LAST, date_of_birth DESC NULLS LAST,
                 college_name DESC NULLS LAST, country DESC NULLS LAST,
                 draft_team_id DESC NULLS LAST, draft_pick_num DESC NULLS LAST,
                 draft_round DESC NULLS LAST, draft_season_year DESC NULLS LAST
    )
), stored AS (
    SELECT * EXCLUDE (is_new) FROM reduced WHERE NOT is_new
), staged AS (
    SELECT * EXCLUDE (is_new) FROM reduced WHERE is_new
)
SELECT *, 'inserted' AS outcome FROM staged ANTI JOIN stored USING (player_id)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN staged USING (player_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM staged INTERSECT FROM stored)
UNION ALL SELECT *, 'updated'
FROM (FROM staged EXCEPT FROM stored) SEMI JOIN stored USING (player_id)
