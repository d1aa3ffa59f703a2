-- Each franchise's record per season, and its place in its conference.
WITH scored AS (
    SELECT *,
           CASE
               WHEN description LIKE '%3pt Shot: Made%' THEN 3
               WHEN description LIKE '%: Made%' THEN 2
               WHEN description LIKE '%Free Throw%' AND description NOT LIKE '%Missed%' THEN 1
               ELSE 0
           END AS score
    FROM play_by_play
), totals AS (
    SELECT game_code, game_date, team_id, sum(score) AS points
    FROM scored
    WHERE team_id <> '0'
    GROUP BY game_code, game_date, team_id
    QUALIFY count(*) OVER (PARTITION BY game_code, game_date) = 2
), sides AS (
    SELECT (year(game_date) - (month(game_date) < 9)::INT)::INT AS season,
           own.team_id, other.team_id AS opponent_id, own.points - other.points AS margin
    FROM totals AS own JOIN totals AS other USING (game_code, game_date)
    WHERE own.team_id <> other.team_id
), franchises AS (
    SELECT team_id, coalesce(min(nullif(conference_name, '')), 'unknown') AS conference_name
    FROM teams
    WHERE isnbafranchise
    GROUP BY team_id
), records AS (
    SELECT season, team_id, conference_name,
           count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
           count(*) FILTER (margin = 0) AS ties, sum(margin)::BIGINT AS point_margin,
           wins / count(*) AS win_pct
    FROM sides JOIN franchises USING (team_id)
    GROUP BY season, team_id, conference_name
)
SELECT *,
       row_number() OVER (
           PARTITION BY season, conference_name ORDER BY win_pct DESC, point_margin DESC, team_id
       )::INT AS place
FROM records
