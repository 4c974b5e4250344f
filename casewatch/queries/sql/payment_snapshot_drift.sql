WITH listed AS (
    SELECT DISTINCT ON (case_id) case_id AS payment_id, state AS status, changed_at, changed_nanos
    FROM carried WHERE action = 'payment'
    ORDER BY changed_at DESC, changed_nanos DESC, seq, position
)
SELECT payment_id, l.status AS snapshot_status, l.changed_at AS snapshot_changed_at,
       t.status AS tracked_status, t.changed_at AS tracked_changed_at,
       CASE WHEN t.status IS NULL THEN 'untracked'
            WHEN (l.changed_at, l.changed_nanos) > (t.changed_at, t.changed_nanos) THEN 'behind'
            WHEN (l.changed_at, l.changed_nanos) < (t.changed_at, t.changed_nanos) THEN 'ahead'
            ELSE 'conflict' END AS finding
FROM listed l LEFT JOIN tracked_payments t USING (payment_id)
WHERE l.status IS DISTINCT FROM t.status
