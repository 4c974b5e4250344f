SELECT state, count(*) AS case_count, count(*) FILTER (days < 1) AS under_1_day,
       count(*) FILTER (days BETWEEN 1 AND 6) AS days_1_to_7,
       count(*) FILTER (days BETWEEN 7 AND 29) AS days_7_to_30,
       count(*) FILTER (days >= 30) AS from_30_days,
       first(case_id ORDER BY changed_at, case_id) AS oldest_case_id,
       min(changed_at) AS oldest_changed_at
FROM (SELECT *, date_sub('day', changed_at, TIMESTAMP '2024-04-15') AS days FROM final_cases)
WHERE state NOT IN (FROM terminal)
GROUP BY state
