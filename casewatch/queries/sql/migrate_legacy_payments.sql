SELECT * FROM (
    SELECT DISTINCT id AS payment_id, fnr AS person_id, orgnr AS employer_id, type AS payment_type,
           status, endringstidspunkt AS changed_at,
           endringstidspunkt_nanos::BIGINT AS changed_nanos,
           strftime(neste_paminnelsetidspunkt, '%Y-%m-%d %H:%M:%S.%f') AS next_reminder_at,
           antall_ganger_paminnet AS reminder_count, data AS payload, opprettet AS created_at
    FROM legacy_payments
)
WHERE COLUMNS(* EXCLUDE (next_reminder_at)) IS NOT NULL
  AND length(payment_id) <= 36 AND regexp_full_match(payment_id, '[0-9a-fA-F]+(-[0-9a-fA-F]+){4}')
  AND payment_type IN (FROM payment_types) AND length(person_id) <= 32 AND length(employer_id) <= 32
  AND length(status) <= 64 AND json_valid(payload)
QUALIFY count(*) OVER (PARTITION BY payment_id) = 1
