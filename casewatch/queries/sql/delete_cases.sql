SELECT case_id, person_id, employer_id, state, changed_at, changed_nanos
FROM stored_cases
WHERE case_id NOT IN (SELECT case_id FROM deletes WHERE kind = 'discard')
