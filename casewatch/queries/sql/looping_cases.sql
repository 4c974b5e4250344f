SELECT case_id, state, count(*) AS entries, max(recent) AS peak_entries,
       first(changed_at ORDER BY recent DESC, changed_at) AS peak_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY case_id, state ORDER BY changed_at
                             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS recent
    FROM history
)
GROUP BY 1, 2
HAVING peak_entries >= 4
