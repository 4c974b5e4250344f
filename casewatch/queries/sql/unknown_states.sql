SELECT state, count(*) AS upserts, count(DISTINCT case_id) AS case_count, min(seq) AS first_seq,
       max(changed_at) AS last_changed_at, state IN (FROM terminal) AS is_terminal
FROM mutations ANTI JOIN state_policies USING (state)
WHERE action = 'upsert'
GROUP BY state
