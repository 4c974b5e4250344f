SELECT state, least(reminder_number, 10) AS attempt, count(*) AS reminders,
       count(answered_at) AS answered, count(answered_at) / count(*) AS answer_rate,
       avg(epoch_us(answered_at) - epoch_us(sent_at)) / 1e6 AS mean_answer_seconds
FROM answers
GROUP BY 1, 2
