-- What each capture keeps and drops under each pause limit.
SELECT capture_id, gap_limit,
       count(*) FILTER (max_action_interval <= gap_limit) AS kept_segments,
       count(*) - kept_segments AS dropped_segments,
       count(DISTINCT first_hand_id) FILTER (max_action_interval <= gap_limit) AS kept_hands,
       sum(if(max_action_interval > gap_limit, events, 0))::BIGINT AS dropped_events,
       dropped_segments / count(*) AS dropped_share
FROM (SELECT *, unnest([20, 30, 60]) AS gap_limit FROM $hand_segments WHERE hand_sequence > 0)
GROUP BY capture_id, gap_limit
