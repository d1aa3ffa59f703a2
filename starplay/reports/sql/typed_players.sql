-- The player table with typed columns and real nulls.
WITH cleaned AS (
    SELECT player_id, nullif(nullif(COLUMNS(* EXCLUDE (player_id)), ''), 'null') AS "\0"
    FROM players
), numbers AS (
    SELECT player_id, first_name, last_name, isactive, date_of_birth, college_name, country,
           try_cast(regexp_extract(COLUMNS('^(?:height|weight|draft)_.*'), '^[0-9]{1,4}$') AS INT)
               AS "\0"
    FROM cleaned
)
SELECT player_id, coalesce(first_name || ' ' || last_name, first_name, last_name) AS full_name,
       CASE isactive WHEN 'True' THEN true WHEN 'False' THEN false END AS is_active,
       12 * height_feet + height_inches AS total_inches, weight_pound AS pounds,
       try_cast(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d$') AS DATE) AS birth_date,
       draft_season_year AS draft_year, draft_round, draft_pick_num AS draft_pick,
       college_name, country
FROM numbers
