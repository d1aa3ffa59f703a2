-- The parts of each scheduled game code, and whether they fit its date and known teams.
WITH parts AS (
    SELECT game_code, game_date,
           CASE WHEN regexp_full_match(game_code, '\d{8}/[A-Z]{6}')
               THEN try_cast(concat_ws('-', game_code[1:4], game_code[5:6], game_code[7:8]) AS DATE)
           END AS code_date,
           if(code_date IS NULL, NULL, game_code[10:12]) AS visitor_tricode,
           if(code_date IS NULL, NULL, game_code[13:15]) AS home_tricode
    FROM game_schedule
)
SELECT *,
       CASE
           WHEN code_date IS NULL THEN 'malformed'
           WHEN game_date IS NULL THEN 'no_date'
           WHEN game_date <> code_date THEN 'date_differs'
           WHEN visitor_tricode IN (SELECT tricode FROM teams)
               AND home_tricode IN (SELECT tricode FROM teams) THEN 'ok'
           ELSE 'unknown_team'
       END AS status
FROM parts
