WITH last_deletes AS (
    SELECT case_id, action, seq, position FROM deletes
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY seq DESC, position DESC) = 1
)
SELECT m.case_id, m.action, m.seq, m.position, person_id, employer_id, state, changed_at,
       changed_nanos
FROM mutations m LEFT JOIN last_deletes d ON m.case_id = d.case_id
WHERE m.action = 'upsert' AND (d.seq IS NULL OR (m.seq, m.position) > (d.seq, d.position))
QUALIFY row_number() OVER (PARTITION BY m.case_id
                           ORDER BY changed_at DESC, changed_nanos DESC, m.seq, m.position) = 1
UNION ALL BY NAME
FROM last_deletes
