SELECT seq, position, case_id, person_id, employer_id, arrived_at FROM deletes
WHERE kind = 'snapshot'
