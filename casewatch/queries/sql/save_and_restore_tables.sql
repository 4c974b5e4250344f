SELECT * REPLACE (strftime(next_reminder_at, '%Y-%m-%d %H:%M:%S.%f') AS next_reminder_at)
FROM (
    SELECT 'cases' AS table_name, case_id AS row_key, person_id, changed_at, changed_nanos,
           next_reminder_at, reminder_count, payload
    FROM stored_cases
    UNION ALL
    SELECT 'persons', person_id, person_id, last_activity_at, NULL, next_reminder_at, NULL, NULL
    FROM stored_persons
    UNION ALL
    SELECT 'payments', payment_id, person_id, changed_at, changed_nanos,
           next_reminder_at, reminder_count, payload
    FROM stored_payments
)
