WITH due AS (
    SELECT source, greatest(date_trunc('hour', next_reminder_at), '2024-02-19') AS hour_start
    FROM (SELECT 'case' AS source, next_reminder_at FROM stored_cases
        WHERE state NOT IN (FROM terminal)
          UNION ALL SELECT 'person', next_reminder_at FROM stored_persons
          UNION ALL SELECT 'payment', next_reminder_at FROM stored_payments)
    WHERE next_reminder_at IS NOT NULL
)
SELECT hour_start, count(*) FILTER (source = 'case') AS case_reminders,
       count(*) FILTER (source = 'person') AS person_reminders,
       count(*) FILTER (source = 'payment') AS payment_reminders,
       (sum(count(source)) OVER (ORDER BY hour_start))::BIGINT AS running_total
FROM range(TIMESTAMP '2024-02-19', TIMESTAMP '2024-02-26', INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN due USING (hour_start)
GROUP BY hour_start
