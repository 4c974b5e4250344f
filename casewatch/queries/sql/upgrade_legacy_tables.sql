SELECT * REPLACE (strftime(next_reminder_at, '%Y-%m-%d %H:%M:%S.%f') AS next_reminder_at)
FROM (
    SELECT 'cases' AS table_name, vedtaksperiode_id AS row_key, fnr AS person_id,
           endringstidspunkt AS changed_at, endringstidspunkt_nanos AS changed_nanos,
           neste_paminnelsetidspunkt AS next_reminder_at, antall_ganger_paminnet AS reminder_count,
           data AS payload
    FROM legacy_cases
    UNION ALL
    SELECT 'persons', printf(if(fnr < 0, '%d', '%011d'), fnr) AS id, id, siste_aktivitet, NULL,
           neste_paminnelsetidspunkt, NULL, NULL
    FROM legacy_persons
    UNION ALL
    SELECT 'payments', id, fnr, endringstidspunkt, endringstidspunkt_nanos,
           neste_paminnelsetidspunkt, antall_ganger_paminnet, data
    FROM legacy_payments
)
