WITH RECURSIVE pairs AS (
    SELECT case_id, person_id FROM stored_cases
    UNION SELECT case_id, person_id FROM mutations WHERE action = 'upsert'
),
reach(person_id, other_id) AS (
    SELECT person_id, person_id FROM pairs
    UNION
    SELECT reach.person_id, b.person_id
    FROM reach JOIN pairs a ON a.person_id = other_id JOIN pairs b ON b.case_id = a.case_id
)
SELECT person_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY person_id
