SELECT state AS from_state, next_state AS to_state, count(*) AS moves,
       count(DISTINCT case_id) AS case_count,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM history
WHERE next_state IS NOT NULL
GROUP BY state, next_state
