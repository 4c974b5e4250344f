SELECT payment_id, person_id, payment_type, status, next_reminder_at AS due_at,
       reminder_count + 1 AS reminder_count
FROM stored_payments
WHERE next_reminder_at <= '2024-02-19 21:30:00'
