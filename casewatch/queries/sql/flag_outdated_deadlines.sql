SELECT case_id, c.state, policy,
       strftime(next_reminder_at, '%Y-%m-%d %H:%M:%S.%f') AS next_reminder_at
FROM stored_cases c
JOIN allowed a ON a.state = c.state AND base = changed_at AND nanos = changed_nanos
WHERE reminder_count = 0 AND NOT needs_recompute AND c.state NOT IN (FROM terminal)
GROUP BY 1, 2, 3, 4
HAVING NOT bool_or(c.next_reminder_at BETWEEN first_at AND last_at
                   AND microsecond(c.next_reminder_at) = microsecond(first_at))
