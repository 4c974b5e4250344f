WITH holdings AS (
    SELECT person_id, 'case' AS source, employer_id, next_reminder_at,
           state IN (FROM terminal) AS finished
    FROM stored_cases
    UNION ALL SELECT person_id, 'payment', employer_id, next_reminder_at, false FROM stored_payments
    UNION ALL SELECT person_id, 'person', NULL, next_reminder_at, false FROM stored_persons
)
SELECT person_id, bool_or(source = 'person') AS has_person_row, last_activity_at,
       count(*) FILTER (source = 'case') AS case_count,
       count(*) FILTER (source = 'case' AND NOT finished) AS unfinished_cases,
       count(*) FILTER (source = 'payment') AS payment_count,
       count(DISTINCT employer_id) AS employer_count,
       min(h.next_reminder_at) FILTER (NOT finished AND year(h.next_reminder_at) <> 9999)
           AS next_due_at
FROM holdings h LEFT JOIN stored_persons USING (person_id)
GROUP BY person_id, last_activity_at
