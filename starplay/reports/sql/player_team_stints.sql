-- Each unbroken run of a player's games for one team.
WITH appearances AS (
    SELECT player_id, game_date, game_code, team_id
    FROM play_by_play
    WHERE player_id <> '0' AND team_id <> '0'
    GROUP BY player_id, game_date, game_code, team_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY player_id, game_date, game_code ORDER BY count(*) DESC, team_id
    )
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_code) AS game_no,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date, game_code)
               AS team_no
    FROM appearances
)
SELECT player_id, row_number() OVER stints::INT AS stint_no, team_id,
       min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games,
       lead(team_id) OVER stints IS NULL AS is_latest
FROM numbered
GROUP BY player_id, team_id, game_no - team_no
WINDOW stints AS (PARTITION BY player_id ORDER BY min(game_no))
