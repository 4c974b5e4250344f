WITH last_life AS (FROM effects QUALIFY life = max(life) OVER (PARTITION BY case_id) AND life > 0)
SELECT case_id, last(after.state ORDER BY step) AS state,
       last(after.changed_at ORDER BY step) AS changed_at,
       min(seq) AS delete_seq, min(seq) FILTER (action = 'upsert') AS return_seq,
       arg_min(kind, step) FILTER (action = 'upsert') AS return_kind, max(life)::BIGINT AS deletes
FROM last_life
GROUP BY case_id
HAVING count(*) > 1
