-- Per identified hand: the cards of its latest streets, those of its latest result, and its end.
SELECT hand_id,
       list_concat(
           last(community_cards ORDER BY event_timestamp, event_id) FILTER (street = 1),
           last(community_cards ORDER BY event_timestamp, event_id) FILTER (street = 2),
           last(community_cards ORDER BY event_timestamp, event_id) FILTER (street = 3),
           []::BIGINT[]) AS dealt,
       last(community_cards ORDER BY event_timestamp, event_id)
           FILTER (api_type_id = 306 AND len(community_cards) > 0) AS run_out,
       max(event_timestamp) FILTER (api_type_id = 306) AS end_timestamp
FROM (SELECT *, if(api_type_id = 305 AND community_cards IS NOT NULL, phase, NULL) AS street
      FROM $stg_hand_events)
WHERE hand_id IS NOT NULL
GROUP BY hand_id
