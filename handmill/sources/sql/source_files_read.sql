-- One row per event of a readable file.
WITH parsed AS (
    SELECT file_id, capture_id, generate_subscripts(events, 1) - 1 AS event_index,
           -- The declared keys of an event, with their types.
           from_json(unnest(events), '{
               "timestamp": "BIGINT", "ApiTypeId": "BIGINT", "HandId": "BIGINT",
               "Progress": {"Phase": "BIGINT", "NextActionSeat": "BIGINT", "Pot": "BIGINT"},
               "ActionType": "BIGINT", "Chip": "BIGINT", "BetChip": "BIGINT", "SeatIndex": "BIGINT",
               "Game": {"ButtonSeat": "BIGINT", "SmallBlindSeat": "BIGINT",
                        "BigBlindSeat": "BIGINT", "SmallBlind": "BIGINT", "BigBlind": "BIGINT",
                        "Ante": "BIGINT", "CurrentBlindLv": "BIGINT",
                        "NextBlindUnixSeconds": "BIGINT"},
               "SeatUserIds": ["BIGINT"], "Player": {"HoleCards": ["BIGINT"]},
               "CommunityCards": ["BIGINT"],
               "Results": [{"UserId": "BIGINT", "HoleCards": ["BIGINT"], "RankType": "BIGINT",
                            "HandRanking": "BIGINT", "Ranking": "BIGINT", "RewardChip": "BIGINT"}]
           }') AS e
    FROM $readable_files)
SELECT file_id, event_index, capture_id, epoch_ms(e.timestamp) AS event_timestamp,
       -- The names that the client's protocol gives its event types.
       MAP {201: 'RES_ENTRY_QUEUED', 202: 'RES_ACTION_COMPLETED', 203: 'RES_ENTRY_CANCEL_QUEUED',
            204: 'RES_HAND_STARTED', 205: 'RES_TIME_REMAINED', 206: 'RES_STAMP_SENT',
            210: 'RES_OPEN_FOLDED_HAND', 212: 'RES_LEAVE_COMPLETED', 213: 'RES_ENTRY_CANCELED',
            214: 'RES_ADDON_COMPLETED', 215: 'RES_ADDON_READY', 301: 'EVT_PLAYER_JOIN',
            303: 'EVT_DEAL', 304: 'EVT_ACTION', 305: 'EVT_DEAL_ROUND', 306: 'EVT_HAND_RESULTS',
            307: 'EVT_SESSION_STARTED', 308: 'EVT_SESSION_DETAILS', 309: 'EVT_SESSION_RESULTS',
            310: 'EVT_STAMP_RECEIVED', 311: 'EVT_HAND_COMPLETED', 313: 'EVT_PLAYER_SEAT_ASSIGNED',
            314: 'EVT_REWARD_CHANGED', 317: 'EVT_BLIND_RAISED', 319: 'EVT_ENTRY_COMPLETED'
       }[e.ApiTypeId] AS api_type,
       e.timestamp AS timestamp_ms, e.ApiTypeId AS api_type_id, e.HandId AS hand_id,
       e.Progress.Phase AS phase, e.ActionType AS action_type,
       e.Progress.NextActionSeat AS next_action_seat, e.Progress.Pot AS pot, e.Chip AS chip,
       e.BetChip AS bet_chip, e.SeatIndex AS seat_index, e.Game.ButtonSeat AS button_seat,
       e.Game.SmallBlindSeat AS sb_seat, e.Game.BigBlindSeat AS bb_seat, e.Game.SmallBlind AS sb,
       e.Game.BigBlind AS bb, e.Game.Ante AS ante, e.Game.CurrentBlindLv AS current_blind_lv,
       e.Game.NextBlindUnixSeconds AS next_blind_unix_seconds, e.SeatUserIds AS seat_user_ids,
       e.Player.HoleCards AS hole_cards, e.CommunityCards AS community_cards,
       [{user_id: r.UserId, hole_cards: r.HoleCards, rank_type: r.RankType,
         hand_ranking: r.HandRanking, ranking: r.Ranking, reward_chip: r.RewardChip}
        FOR r IN e.Results] AS results
FROM parsed
