WITH gaps AS (
    SELECT person_id, arrived_at,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at))
               OVER (PARTITION BY person_id ORDER BY arrived_at) AS gap
    FROM changes
),
spells AS (
    SELECT *, count(*) FILTER (gap > 168 * 3600000000)
               OVER (PARTITION BY person_id ORDER BY arrived_at) AS spell
    FROM gaps
)
SELECT person_id, max(arrived_at) + INTERVAL 168 HOUR AS due_at, max(arrived_at) AS last_arrived_at,
       count(*) AS changes
FROM spells
GROUP BY person_id, spell
HAVING due_at < (SELECT max(arrived_at) FROM message_log)
