-- Each player's circle: the least id among the players they can reach through regular partners.
WITH RECURSIVE players AS (SELECT DISTINCT player_id FROM $seated_players),
links AS (
    SELECT unnest([player_a, player_b]) AS player_id, unnest([player_b, player_a]) AS partner
    FROM $head_to_head),
reached(player_id, origin) AS (
    SELECT player_id, player_id FROM players
    UNION
    SELECT partner, origin FROM reached JOIN links USING (player_id) WHERE origin < partner)
SELECT player_id, min(origin) AS circle_id, count(*) OVER (PARTITION BY min(origin)) AS circle_size,
       (SELECT count(*) FROM links WHERE links.player_id = reached.player_id) AS partners
FROM reached GROUP BY player_id
