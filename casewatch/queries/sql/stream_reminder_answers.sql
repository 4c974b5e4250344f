SELECT reminder_id, case_id, sent_at, answer_seq, answer_state, answered_at FROM answers
