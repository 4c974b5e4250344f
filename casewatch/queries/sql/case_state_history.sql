SELECT case_id, step, seq, state, changed_at AS entered_at, left_at, next_state FROM history
