SELECT case_id, c.state, policy, needs_recompute,
       strftime(next_reminder_at, '%Y-%m-%d %H:%M:%S.%f') AS next_reminder_at,
       CASE WHEN bool_or(next_reminder_at BETWEEN first_at AND last_at
                         AND microsecond(next_reminder_at) = microsecond(first_at)) THEN 'ok'
            WHEN bool_and(next_reminder_at < first_at) THEN 'early'
            WHEN bool_and(next_reminder_at > last_at) THEN 'late'
            ELSE 'impossible' END AS verdict
FROM stored_cases c
JOIN allowed a ON a.state = c.state AND base = changed_at AND nanos = changed_nanos
WHERE reminder_count = 0
GROUP BY 1, 2, 3, 4, 5
