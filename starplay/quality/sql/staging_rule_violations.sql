-- The staged rows that break each rule of the data dictionary.
WITH counted (rule_name, checked_rows, violations) AS (
    SELECT 'play_code_null', count(*), count(*) FILTER (game_code IS NULL)
    FROM staging_pbp
    UNION ALL
    SELECT 'play_event_type', count(*),
           count(*) FILTER (NOT regexp_full_match(event_type, '[1-9]|1\d|20'))
    FROM staging_pbp
    UNION ALL
    SELECT 'play_description_length', count(*), count(*) FILTER (strlen(description) > 256)
    FROM staging_pbp
    UNION ALL
    SELECT 'schedule_code_null', count(*), count(*) FILTER (game_code IS NULL)
    FROM staging_schedule
    UNION ALL
    SELECT 'schedule_date_null', count(*), count(*) FILTER (game_date IS NULL)
    FROM staging_schedule
    UNION ALL
    SELECT 'player_id_null', count(*), count(*) FILTER (coalesce(player_id, 'null') = 'null')
    FROM staging_players
    UNION ALL
    SELECT 'team_id_null', count(*), count(*) FILTER (team_id IS NULL)
    FROM staging_teams
    UNION ALL
    SELECT 'team_tricode', count(*), count(*) FILTER (length(tricode) <> 3)
    FROM staging_teams
)
SELECT *, violations = 0 AS passed FROM counted
