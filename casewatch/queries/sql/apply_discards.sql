SELECT case_id, person_id, employer_id, state, changed_at, changed_nanos, reminder_count,
       strftime(next_reminder_at, '%Y-%m-%d %H:%M:%S.%f') AS next_reminder_at
FROM stored_cases
WHERE case_id NOT IN (SELECT case_id FROM deletes WHERE kind = 'discard')
