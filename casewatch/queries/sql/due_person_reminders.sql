SELECT person_id, last_activity_at, next_reminder_at AS due_at
FROM stored_persons
WHERE next_reminder_at <= '2024-02-23'
