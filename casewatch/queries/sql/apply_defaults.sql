SELECT seq, case_id, person_id, employer_id, state, changed_at, changed_nanos,
       false AS needs_recompute, 0 AS reminder_count,
       timezone('Europe/Oslo', TIMESTAMP '2024-04-15') AS created_at
FROM changes
