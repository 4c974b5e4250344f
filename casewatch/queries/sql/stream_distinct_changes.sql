SELECT case_id, state, changed_at, changed_nanos, seq, person_id FROM history
