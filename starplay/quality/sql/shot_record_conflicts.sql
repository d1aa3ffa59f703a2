-- The shots whose code, wording and location disagree, with the first conflict of each.
WITH plays AS (
    SELECT *,
           coalesce(event_type IN ('1', '2'), false) AS is_coded,
           coalesce(regexp_matches(description, ': (Made|Missed)'), false) AS is_worded,
           coalesce(locx BETWEEN -250 AND 250 AND locy BETWEEN -50 AND 890, false) AS on_court,
           sqrt(locx::DOUBLE * locx + locy::DOUBLE * locy) / 10 AS feet
    FROM play_by_play
)
SELECT pk_id, game_code, game_date,
       CASE
           WHEN NOT is_worded THEN 'wording'
           WHEN description ILIKE '%jump shot%' AND description NOT LIKE '%Jump shot%'
               THEN 'wording'
           WHEN NOT is_coded THEN 'code'
           WHEN (description LIKE '%: Made%') <> (event_type = '1') THEN 'outcome'
           WHEN NOT on_court THEN 'location'
           WHEN description LIKE '%3pt Shot%' AND feet < 21 THEN 'range'
           WHEN description NOT LIKE '%3pt Shot%' AND feet > 24.75 THEN 'range'
       END AS conflict,
       event_type, locx, locy, description
FROM plays
WHERE (is_coded OR is_worded) AND conflict IS NOT NULL
