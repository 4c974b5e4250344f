SELECT person_id, last_activity_at, next_reminder_at, outcome FROM tracked_persons
WHERE outcome <> 'kept'
