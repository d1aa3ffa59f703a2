-- The longest runs of makes and of misses of each player and each team.
WITH shots AS (
    SELECT game_date, game_code, pk_id, description LIKE '%: Made%' AS made,
           unnest(['player', 'team']) AS subject_kind, unnest([player_id, team_id]) AS subject_id
    FROM play_by_play
    WHERE description LIKE '%: Made%' OR description LIKE '%: Missed%'
), numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY subject_kind, subject_id ORDER BY game_date, game_code, pk_id
           ) AS shot_no,
           row_number() OVER (
               PARTITION BY subject_kind, subject_id, made ORDER BY game_date, game_code, pk_id
           ) AS outcome_no
    FROM shots
    WHERE subject_id <> '0'
), streaks AS (
    SELECT subject_kind, subject_id, made, count(*) AS size,
           min(shot_no) AS first_no, arg_min(pk_id, shot_no) AS first_pk_id
    FROM numbered
    GROUP BY subject_kind, subject_id, made, shot_no - outcome_no
)
SELECT subject_kind, subject_id, sum(size)::BIGINT AS shots,
       max(if(made, size, 0)) AS longest_made, max(if(made, 0, size)) AS longest_missed,
       first(first_pk_id ORDER BY size DESC, first_no) FILTER (made) AS made_from_pk_id
FROM streaks
GROUP BY ALL
