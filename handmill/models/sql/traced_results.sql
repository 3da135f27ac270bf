-- One row per entry of a result event, with the event's id and the entry's place.
SELECT hand_id, entry.user_id AS player_id, entry.hole_cards,
       ['23456789TJQKA'[c // 4 + 1] || 'shdc'[c % 4 + 1]
        FOR c IN entry.hole_cards IF c BETWEEN 0 AND 51] AS hole_cards_str,
       entry.rank_type, entry.hand_ranking, entry.ranking, entry.reward_chip, event_id, place
FROM (SELECT event_id, hand_id, unnest(results) AS entry, generate_subscripts(results, 1) AS place
      FROM api_events WHERE api_type_id = 306)
