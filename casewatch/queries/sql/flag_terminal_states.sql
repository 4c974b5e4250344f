SELECT case_id, state, state IN (FROM terminal) AS is_terminal FROM stored_cases
