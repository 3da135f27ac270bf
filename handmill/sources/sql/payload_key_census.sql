-- The JSON key paths of each event type.
WITH keys AS (
    SELECT event, unnest(json_keys(event)) AS key
    FROM (SELECT unnest(events) AS event FROM $readable_files)),
paths AS (
    SELECT try_cast(event ->> 'ApiTypeId' AS BIGINT) AS api_type_id,
           try_cast(event ->> 'timestamp' AS BIGINT) AS ms,
           unnest(if(json_type(event, key) = 'OBJECT',
                     [key || '.' || child FOR child IN json_keys(event, key)], [key])) AS key_path
    FROM keys)
SELECT api_type_id, key_path, count(*) AS events, min(ms) AS first_ms, max(ms) AS last_ms,
       key_path IN ('timestamp', 'ApiTypeId', 'HandId', 'Progress.Phase', 'ActionType',
           'Progress.NextActionSeat', 'Progress.Pot', 'Chip', 'BetChip', 'SeatIndex',
           'Game.ButtonSeat', 'Game.SmallBlindSeat', 'Game.BigBlindSeat', 'Game.SmallBlind',
           'Game.BigBlind', 'Game.Ante', 'Game.CurrentBlindLv', 'Game.NextBlindUnixSeconds',
           'SeatUserIds', 'Player.HoleCards', 'CommunityCards', 'Results') AS declared
FROM paths
GROUP BY api_type_id, key_path
