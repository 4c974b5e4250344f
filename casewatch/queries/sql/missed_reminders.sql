SELECT seq, case_id, h.state, changed_at AS entered_at, max(last_at) AS latest_due_at,
       coalesce(left_at, '2024-04-15') AS ended_at
FROM history h
ANTI JOIN deletes USING (case_id)
ANTI JOIN reminders USING (case_id, state, changed_at)
JOIN allowed a ON a.state = h.state AND base = changed_at AND nanos = changed_nanos
WHERE changed_at >= '2024-02-26' AND h.state NOT IN (FROM terminal) AND policy <> 'never'
GROUP BY ALL
HAVING ended_at > latest_due_at + INTERVAL 5 MINUTE
