-- Every play beside the greatest row of each of its three keys.
WITH games AS (
    SELECT * FROM game_schedule
    QUALIFY row_number() OVER (
        PARTITION BY game_code ORDER BY game_date DESC NULLS LAST, arena DESC NULLS LAST
    ) = 1
), people AS (
    SELECT DISTINCT ON (player_id) * FROM players ORDER BY ALL DESC NULLS LAST
), sides AS (
    SELECT DISTINCT ON (team_id) * FROM teams ORDER BY ALL DESC NULLS LAST
)
SELECT play.*, arena, first_name || ' ' || last_name AS player_name, position, college_name,
       full_name AS team_name, isnbafranchise, conference_name,
       CASE
           WHEN contains(description, '3pt Shot') THEN '3pt'
           WHEN contains(description, 'Jump shot') THEN 'jump'
           WHEN contains(description, 'Free Throw') THEN 'free_throw'
           WHEN contains(description, ': Made') OR contains(description, ': Missed') THEN 'other'
       END AS shot_kind,
       CASE
           WHEN shot_kind = 'free_throw' THEN NOT contains(description, 'Missed')
           WHEN shot_kind IS NOT NULL THEN contains(description, ': Made')
       END AS made
FROM play_by_play AS play
LEFT JOIN games ON games.game_code = play.game_code
LEFT JOIN people ON people.player_id = play.player_id
LEFT JOIN sides ON sides.team_id = play.team_id
