-- The starts and ends of runs of one phase within each hand.
WITH marked AS (
    SELECT *, (lag(phase) OVER hand IS DISTINCT FROM phase)::INT AS is_phase_start,
           (lead(phase) OVER hand IS DISTINCT FROM phase)::INT AS is_phase_end
    FROM $stg_hand_events WHERE hand_id IS NOT NULL AND phase IS NOT NULL
    WINDOW hand AS (PARTITION BY hand_id ORDER BY event_timestamp, event_id))
SELECT event_id, hand_id, phase, is_phase_start, is_phase_end,
       sum(is_phase_start) OVER (PARTITION BY hand_id ORDER BY event_timestamp, event_id)::BIGINT
           AS run_number
FROM marked
