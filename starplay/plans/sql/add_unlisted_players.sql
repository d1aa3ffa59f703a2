-- The players with plays but no row, each with their commonest last name and their latest team.
WITH plays AS (
    SELECT *,
           regexp_extract(
               description,
               '^\[[^\]]*\] (.+?) (3pt Shot|Foul|Free Throw|Rebound|Substitution|Turnover)',
               1
           ) AS last_name
    FROM play_by_play ANTI JOIN players USING (player_id)
    WHERE player_id <> '0'
), names AS (
    SELECT player_id, last_name
    FROM plays
    WHERE last_name <> ''
    GROUP BY player_id, last_name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, last_name) = 1
)
SELECT player_id, names.last_name,
       last(team_id ORDER BY game_date, pk_id) FILTER (team_id <> '0') AS team_id,
       count(*) AS plays
FROM plays LEFT JOIN names USING (player_id)
GROUP BY player_id, names.last_name
