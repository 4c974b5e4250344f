SELECT case_id, person_id, state, reminder_count, next_reminder_at AS due_at
FROM stored_cases
WHERE next_reminder_at <= '2024-02-19 12:00:00' AND state NOT IN (FROM terminal)
