-- Each team's shooting per season, by its tricode's place in the game code.
WITH shots AS (
    SELECT (year(game_date) - (month(game_date) < 9)::INT)::INT AS season, team_id,
           game_code[13:15] = tricode AS at_home, (description LIKE '%: Made%')::INT AS made
    FROM play_by_play
    JOIN (SELECT team_id, min(tricode) AS tricode FROM teams GROUP BY ALL) USING (team_id)
    WHERE (description LIKE '%: Made%' OR description LIKE '%: Missed%')
      AND regexp_full_match(game_code, '\d{8}/[A-Z]{6}')
      AND tricode IN (game_code[10:12], game_code[13:15])
)
SELECT season, team_id,
       count(*) FILTER (at_home) AS home_shots, count(*) FILTER (NOT at_home) AS away_shots,
       avg(made) FILTER (at_home) AS home_pct, avg(made) FILTER (NOT at_home) AS away_pct
FROM shots
GROUP BY ALL
