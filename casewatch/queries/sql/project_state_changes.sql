SELECT seq, case_id, person_id, employer_id, state, changed_at, changed_nanos,
       state IN (FROM terminal) AS is_terminal
FROM changes
