SELECT *, if(is_terminal AND changed_at < '2024-02-05', 'archive', 'live') AS destination
FROM (SELECT case_id, state, changed_at, state IN (FROM terminal) AS is_terminal FROM stored_cases)
