-- The ids behind each shared full name, with their plays.
WITH shared AS (
    SELECT *, count(*) OVER (PARTITION BY full_name) AS ids_sharing
    FROM (SELECT DISTINCT first_name || ' ' || last_name AS full_name, player_id FROM players)
    WHERE full_name IS NOT NULL
    QUALIFY ids_sharing > 1
)
SELECT full_name, player_id, ids_sharing, count(pk_id) AS plays, max(game_date) AS last_game_date
FROM shared LEFT JOIN play_by_play USING (player_id)
GROUP BY ALL
