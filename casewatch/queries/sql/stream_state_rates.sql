SELECT date_trunc('hour', changed_at) AS hour_start, state, count(*) AS changes,
       count(*) FILTER (arrived_local > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM changes
GROUP BY 1, 2
