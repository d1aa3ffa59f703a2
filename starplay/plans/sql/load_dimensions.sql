-- The old dimension rows and the staged ones that have a key, as text.
SELECT 'game_schedule' AS table_name, game_code AS row_key,
       [game_code, game_date::VARCHAR, arena, city, state] AS row_values
FROM (
    FROM game_schedule
    UNION ALL SELECT * EXCLUDE (game_id) FROM staging_schedule WHERE game_code IS NOT NULL
)
UNION ALL
SELECT 'players', player_id,
       [first_name, last_name, player_id, team_id, jersey, isactive, position, height_feet,
        height_inches, weight_pound, date_of_birth, college_name, country, draft_team_id,
        draft_pick_num, draft_round, draft_season_year]
FROM (FROM players UNION ALL FROM staging_players WHERE player_id IS NOT NULL)
UNION ALL
SELECT 'teams', team_id,
       [team_id, isnbafranchise::VARCHAR, city, full_name, tricode, nickname, conference_name,
        division_name]
FROM (FROM teams UNION ALL FROM staging_teams WHERE team_id IS NOT NULL)
