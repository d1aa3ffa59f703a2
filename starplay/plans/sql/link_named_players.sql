-- Each name in a play, with the players of that game and side who bear it.
WITH roles(role, marker) AS (
    VALUES ('assist', 'Assist: '), ('block', 'Block: '), ('substitute', 'replaced by ')
), mentions AS (
    SELECT *, substr(description, strpos(description, marker) + length(marker)) AS rest,
           trim(CASE WHEN role = 'substitute' THEN rest
                     WHEN contains(rest, ' (') THEN split_part(rest, ' (', 1) END, ' ') AS named_as
    FROM play_by_play JOIN roles ON contains(description, marker)
), bearers AS (
    SELECT DISTINCT game_code, game_date, player_id, play.team_id, last_name
    FROM play_by_play AS play JOIN players USING (player_id)
    WHERE player_id <> '0' AND play.team_id <> '0'
)
SELECT pk_id, role, named_as, count(DISTINCT b.player_id) AS candidates,
       CASE WHEN candidates = 1 THEN min(b.player_id) END AS linked_player_id
FROM mentions AS m
LEFT JOIN bearers AS b
  ON b.game_code = m.game_code AND b.game_date = m.game_date AND b.last_name = named_as
 AND m.team_id <> '0' AND b.player_id IS DISTINCT FROM m.player_id
 AND if(role = 'block', b.team_id <> m.team_id, b.team_id = m.team_id)
WHERE named_as <> ''
GROUP BY pk_id, role, named_as
