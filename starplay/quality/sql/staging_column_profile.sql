-- Missing, distinct and longest values of each staged column, viewed as text.
WITH cells AS (
    SELECT 'staging_pbp' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_pbp)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_schedule' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_schedule)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_players' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_players)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_teams' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_teams)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT declared.table_name, declared.column_name, count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x{85}]*')) AS blank_count,
       count(*) FILTER (value = 'null') AS null_word_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM information_schema.columns AS declared LEFT JOIN cells USING (table_name, column_name)
WHERE declared.table_name IN ('staging_pbp', 'staging_schedule', 'staging_players', 'staging_teams')
GROUP BY 1, 2
