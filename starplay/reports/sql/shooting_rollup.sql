-- Shots by team, with subtotals by division, conference and season.
WITH places AS (
    SELECT team_id, coalesce(nullif(conference_name, ''), 'unknown') AS conference,
           coalesce(nullif(division_name, ''), 'unknown') AS division
    FROM teams
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY conference, division) = 1
), shots AS (
    SELECT (year(game_date) - (month(game_date) < 9)::INT)::INT AS season,
           coalesce(conference, 'unknown') AS conference_name,
           coalesce(division, 'unknown') AS division_name, team_id, description
    FROM play_by_play LEFT JOIN places USING (team_id)
    WHERE team_id <> '0' AND (description LIKE '%: Made%' OR description LIKE '%: Missed%')
)
SELECT CASE grouping(conference_name, division_name, team_id)
           WHEN 0 THEN 'team' WHEN 1 THEN 'division' WHEN 3 THEN 'conference' ELSE 'season'
       END AS level_name,
       season, conference_name, division_name, team_id, count(*) AS shots,
       count(*) FILTER (description LIKE '%: Made%') AS made,
       avg((description LIKE '%: Made%')::INT) AS made_pct,
       avg((description LIKE '%3pt Shot%')::INT) AS three_share
FROM shots
GROUP BY season, ROLLUP (conference_name, division_name, team_id)
