WITH entries AS (
    SELECT payment_id, status, changed_at, changed_nanos, min(change_id) AS change_id
    FROM usable_payment_changes GROUP BY ALL
),
waits AS (
    SELECT status, epoch_us(lead(changed_at) OVER in_time) - epoch_us(changed_at) AS micros
    FROM entries
    WINDOW in_time AS (PARTITION BY payment_id ORDER BY changed_at, changed_nanos, change_id)
    QUALIFY lead(status) OVER in_time <> status
),
usual AS (
    SELECT status, list(micros ORDER BY micros)[(count(*) * 99 + 99) // 100] AS usual_micros
    FROM waits SEMI JOIN payment_policies USING (status) GROUP BY status
)
SELECT payment_id, person_id, status, changed_at,
       epoch_us(TIMESTAMP '2024-04-15') - epoch_us(changed_at) AS waited_micros, usual_micros
FROM tracked_payments JOIN usual USING (status)
WHERE waited_micros > usual_micros
