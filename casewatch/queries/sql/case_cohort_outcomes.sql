WITH finishes AS (
    SELECT case_id, min(changed_at) AS finished_at FROM history WHERE state IN (FROM terminal)
    GROUP BY 1
),
outcomes AS (
    SELECT *, CASE WHEN case_id IN (SELECT case_id FROM deletes) THEN 'discarded'
                   WHEN finished_at IS NOT NULL THEN 'finished' ELSE 'waiting' END AS outcome
    FROM history LEFT JOIN finishes USING (case_id)
    WHERE step = 1 AND state LIKE '%START'
)
SELECT date_trunc('week', changed_at)::DATE AS week, state AS start_state, count(*) AS case_count,
       count(*) FILTER (outcome = 'discarded') AS discarded,
       count(*) FILTER (outcome = 'finished') AS finished,
       count(*) FILTER (outcome = 'waiting') AS waiting,
       median((epoch_us(finished_at) - epoch_us(changed_at)) / 3600e6) FILTER (outcome = 'finished')
           AS median_hours
FROM outcomes
GROUP BY 1, 2
