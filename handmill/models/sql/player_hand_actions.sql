-- One row per hand and known player, condensed from their actions.
WITH paired AS (
    SELECT *, action_name IN ('BET', 'RAISE') AS raising,
           lag({name: action_name, player: player_id}) OVER (
               PARTITION BY hand_id ORDER BY action_order, event_timestamp, phase NULLS LAST
           ) AS before
    FROM player_actions),
raisers AS (
    SELECT hand_id, list(player_id) AS raiser_ids FROM paired
    WHERE phase = 0 AND raising AND player_id IS NOT NULL GROUP BY hand_id)
SELECT hand_id, player_id,
       (count(*) FILTER (phase = 0 AND (raising OR action_name = 'CALL')) > 0)::INT AS is_vpip,
       (count(*) FILTER (phase = 0 AND raising) > 0)::INT AS is_pfr,
       (count(*) FILTER (phase = 0 AND action_name = 'RAISE' AND before.name = 'RAISE') > 0)::INT
           AS is_3bet,
       (is_pfr = 1 AND count(*) FILTER (phase = 1 AND raising) > 0)::INT AS cbet_flop,
       (count(*) FILTER (action_name = 'FOLD' AND before.name IN ('BET', 'RAISE')
                         AND list_contains(raiser_ids, before.player)) > 0)::INT AS fold_to_cbet,
       min(player_chip) AS starting_stack, max(player_chip) AS final_stack,
       sum(bet_chip)::BIGINT AS total_invested, avg(bet_chip) AS pressure_index,
       count(*) FILTER (raising OR action_name = 'ALL_IN')
           / greatest(count(*) FILTER (action_name = 'CALL'), 1) AS aggression_factor
FROM paired LEFT JOIN raisers USING (hand_id)
WHERE player_id IS NOT NULL
GROUP BY hand_id, player_id
