WITH evidence AS (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY seq NULLS FIRST, position) AS step
    FROM (FROM mutations UNION ALL BY NAME FROM stored_upserts)
),
surviving AS (
    FROM evidence WHERE seq IS NULL OR arrived_local < '2024-03-13 14:00:00'
    QUALIFY step > max(if(action = 'delete', step, 0)) OVER (PARTITION BY case_id)
),
known AS (
    SELECT DISTINCT ON (case_id) case_id, state AS known_state, changed_at AS known_changed_at
    FROM surviving ORDER BY changed_at DESC, changed_nanos DESC, step
),
actual AS (
    SELECT DISTINCT ON (case_id) case_id, state AS actual_state, changed_at AS actual_changed_at
    FROM evidence WHERE changed_at < '2024-03-13 14:00:00'
    ORDER BY changed_at DESC, changed_nanos DESC, step
)
SELECT *, known_state IS DISTINCT FROM actual_state AS differs FROM known
LEFT JOIN actual USING (case_id)
