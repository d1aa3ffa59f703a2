-- The rows and the non-null values per column of the star that staging loads.
WITH tables AS (
    SELECT 'play_by_play' AS table_name,
           ['pk_id', 'game_code', 'game_date', 'description', 'event_type', 'locx', 'locy',
            'make_type', 'player_id', 'team_id'] AS names,
           count(*) AS row_count,
           [count(*), count(game_code), count(game_date), count(description), count(event_type),
            count(locx), count(locy), count(make_type), count(player_id), count(team_id)] AS counts
    FROM staging_pbp JOIN staging_schedule USING (game_code) WHERE game_date IS NOT NULL
    UNION ALL
    SELECT 'game_schedule' AS table_name,
           ['game_code', 'game_date', 'arena', 'city', 'state'] AS names,
           count(*) AS row_count,
           [count(game_code), count(game_date), count(arena), count(city), count(state)] AS counts
    FROM staging_schedule WHERE game_code IS NOT NULL
    UNION ALL
    SELECT 'players' AS table_name,
           ['first_name', 'last_name', 'player_id', 'team_id', 'jersey', 'isactive', 'position',
            'height_feet', 'height_inches', 'weight_pound', 'date_of_birth', 'college_name',
            'country', 'draft_team_id', 'draft_pick_num', 'draft_round',
            'draft_season_year'] AS names,
           count(*) AS row_count,
           [count(first_name), count(last_name), count(player_id), count(team_id), count(jersey),
            count(isactive), count(position), count(height_feet), count(height_inches),
            count(weight_pound), count(date_of_birth), count(college_name), count(country),
            count(draft_team_id), count(draft_pick_num), count(draft_round),
            count(draft_season_year)] AS counts
    FROM staging_players WHERE player_id IS NOT NULL
    UNION ALL
    SELECT 'teams' AS table_name,
           ['team_id', 'isnbafranchise', 'city', 'full_name', 'tricode', 'nickname',
            'conference_name', 'division_name'] AS names,
           count(*) AS row_count,
           [count(team_id), count(isnbafranchise), count(city), count(full_name), count(tricode),
            count(nickname), count(conference_name), count(division_name)] AS counts
    FROM staging_teams WHERE team_id IS NOT NULL
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
       row_count, unnest(counts) AS filled
FROM tables
