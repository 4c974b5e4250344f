SELECT payment_type, status, count(*) AS payment_count, min(changed_at) AS oldest_changed_at
FROM tracked_payments
GROUP BY ALL
