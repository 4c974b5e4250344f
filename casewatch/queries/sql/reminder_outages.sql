SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
       (SELECT count(*) FROM reminders
        WHERE sent_at >= silent_until AND sent_at < silent_until + INTERVAL 5 MINUTE) AS burst
FROM (SELECT lag(sent_at) OVER (ORDER BY sent_at) AS silent_from, sent_at AS silent_until
    FROM reminders)
WHERE silent_until > silent_from + INTERVAL 30 MINUTE
