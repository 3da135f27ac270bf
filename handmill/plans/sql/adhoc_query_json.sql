-- What each hand paid out, as JSON.
SELECT hand_id,
       json_object('hand_id', hand_id, 'bb', bb, 'community_cards', community_cards,
                   'paid', sum(reward_chip)::BIGINT)::VARCHAR AS row_json
FROM $distinct_hands LEFT JOIN $distinct_results USING (hand_id)
GROUP BY hand_id, bb, community_cards
