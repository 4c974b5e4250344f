WITH refused_ids AS (
    SELECT reminder_id
    FROM reminder_feedback f JOIN reminders r ON f.case_id = r.case_id
        AND sent_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at
    QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY sent_at DESC, reminder_id DESC) = 1
)
SELECT *, refused / reminders AS refusal_rate
FROM (SELECT date_trunc('week', sent_at)::DATE AS week, state, count(*) AS reminders,
             count(*) FILTER (reminder_id IN (FROM refused_ids)) AS refused
      FROM reminders GROUP BY 1, 2)
