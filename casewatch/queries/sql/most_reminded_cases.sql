SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY reminder_count DESC, changed_at,
           case_id))::INT AS place,
       case_id, person_id, reminder_count, changed_at
FROM stored_cases
WHERE state NOT IN (FROM terminal) AND reminder_count >= 1
QUALIFY place <= 10
