WITH pairs AS (
    SELECT *, lag(reminder_id) OVER series AS previous_id, lag(sent_at) OVER series AS base,
           reminder_number::BIGINT - lag(reminder_number) OVER series AS advance
    FROM reminders
    WINDOW series AS (PARTITION BY case_id, state, changed_at ORDER BY sent_at, reminder_id)
),
bounds AS (
    SELECT state, base, min(first_at) AS earliest, max(last_at) AS latest
    FROM allowed WHERE nanos = 0 GROUP BY ALL
)
SELECT reminder_id, case_id, previous_id,
       CASE WHEN advance < 1 THEN 'repeated' WHEN advance > 1 THEN 'skipped'
            WHEN sent_at < earliest THEN 'early'
            WHEN sent_at > latest + INTERVAL 5 MINUTE THEN 'late' END AS finding
FROM pairs JOIN bounds USING (state, base)
WHERE finding IS NOT NULL
