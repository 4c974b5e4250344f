WITH tried AS (
    SELECT DISTINCT trial_id, state, delay_percent, backoff_percent,
           entered_at < TIMESTAMP '2024-04-01' AS trains, len(sent_at) AS sent,
           (epoch_us(coalesce(ended_at, TIMESTAMP '2024-04-15')) - epoch_us(entered_at)) / 3.6e9
               AS wait
    FROM reminder_trials
    WHERE state IS NOT NULL AND delay_percent IS NOT NULL AND backoff_percent IS NOT NULL
      AND sent_at IS NOT NULL AND entered_at <= coalesce(ended_at, entered_at)
),
schedules AS (
    SELECT state, delay_percent, backoff_percent,
           count(*) FILTER (trains) AS n, avg(sent) FILTER (trains) AS mean_sent,
           avg(wait) FILTER (trains) AS mean_wait, var_samp(wait) FILTER (trains) AS spread,
           avg(sent) FILTER (NOT trains) AS later_sent, avg(wait) FILTER (NOT trains) AS later_wait
    FROM tried GROUP BY state, delay_percent, backoff_percent
),
present AS (SELECT * FROM schedules WHERE delay_percent = 100 AND backoff_percent = 100),
best AS (
    SELECT s.* FROM schedules s JOIN present p USING (state)
    WHERE s.n >= 30 AND p.n >= 30 AND s.mean_sent < p.mean_sent
      AND s.mean_wait + 2 * sqrt(s.spread / s.n + p.spread / p.n) <= 1.1 * p.mean_wait
    QUALIFY row_number() OVER (
        PARTITION BY s.state ORDER BY s.mean_sent, s.delay_percent, s.backoff_percent) = 1
)
SELECT t.state, coalesce(policy, 'night') AS policy,
       (SELECT count(*) FROM history h WHERE h.state = t.state) AS live_stays,
       (SELECT count(DISTINCT reminder_id) FROM sent_reminders r WHERE r.state = t.state)
           AS live_reminders,
       coalesce(b.delay_percent, 100) AS delay_percent,
       coalesce(b.backoff_percent, 100) AS backoff_percent,
       held_out, p.later_sent AS present_reminders, p.later_wait AS present_wait,
       if(b.n IS NULL, p.later_sent, b.later_sent) AS proposed_reminders,
       if(b.n IS NULL, p.later_wait, b.later_wait) AS proposed_wait
FROM (SELECT state, count(*) FILTER (NOT trains) AS held_out FROM tried GROUP BY state) t
LEFT JOIN state_policies USING (state)
LEFT JOIN present p USING (state)
LEFT JOIN best b USING (state)
