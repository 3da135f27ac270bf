-- One row per result, with its cards spelled out and classified.
WITH two_cards AS (
    SELECT hand_id, player_id,
           list_max(hole_cards[:2]) // 4 AS high, list_min(hole_cards[:2]) // 4 AS low,
           (hole_cards[1] - hole_cards[2]) % 4 = 0 AS suited
    FROM $distinct_results
    WHERE hole_cards[1] BETWEEN 0 AND 51 AND hole_cards[2] BETWEEN 0 AND 51),
classes AS (
    SELECT hand_id, player_id,
           '23456789TJQKA'[high + 1] || '23456789TJQKA'[low + 1]
               || if(high = low, '', if(suited, 's', 'o')) AS hand_str,
           CASE WHEN high = low THEN 'POCKET_PAIR'
                WHEN suited THEN if(high = low + 1, 'SUITED_CONNECTOR', 'SUITED')
                ELSE if(high = low + 1, 'CONNECTOR', 'OFFSUIT') END AS hand_type,
           if(low >= 9, 'PREMIUM', if(low >= 6, 'MEDIUM', 'SMALL'))
               || if(high = low, '_PAIR', '_CARDS') AS hand_category
    FROM two_cards)
SELECT hand_id, player_id,
       ['23456789TJQKA'[c // 4 + 1] || 'shdc'[c % 4 + 1] FOR c IN hole_cards IF c BETWEEN 0 AND 51]
           AS hole_cards_str,
       hand_str, hand_type, hand_category
FROM $distinct_results LEFT JOIN classes USING (hand_id, player_id)
