SELECT person_id, last_activity_at, (next_reminder_at <= '2024-02-23') IS TRUE AS reminded,
       if(next_reminder_at > '2024-02-23', next_reminder_at, NULL) AS next_reminder_at
FROM stored_persons
