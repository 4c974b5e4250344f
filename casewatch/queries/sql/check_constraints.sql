WITH cells AS (
    SELECT 'legacy_cases' AS table_name, *
    FROM (SELECT id::TEXT AS row_key, COLUMNS(* EXCLUDE (aktor_id))::TEXT FROM legacy_cases)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    UNION ALL
    SELECT 'legacy_persons', *
    FROM (SELECT fnr::TEXT AS row_key, COLUMNS(* EXCLUDE (aktor_id))::TEXT FROM legacy_persons)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    UNION ALL
    SELECT 'legacy_payments', *
    FROM (SELECT id AS row_key, COLUMNS(* EXCLUDE (aktor_id))::TEXT FROM legacy_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
),
judged AS (
    SELECT *, unnest([
        CASE WHEN value IS NULL THEN
                 if(column_name <> 'neste_paminnelsetidspunkt' OR table_name = 'legacy_cases',
                     'null', NULL)
             WHEN column_name IN ('fnr', 'organisasjonsnummer', 'orgnr') AND length(value) > 32
               OR column_name IN ('vedtaksperiode_id', 'tilstand', 'status') AND length(value) > 64
                 THEN 'too_long'
             WHEN column_name = 'type' AND value NOT IN (FROM payment_types) THEN 'unknown_type'
             WHEN column_name = 'data' AND NOT json_valid(value) THEN 'not_json'
             WHEN column_name = 'id' AND table_name = 'legacy_payments' AND (length(value) > 36
                  OR NOT regexp_full_match(value, '[0-9a-fA-F]+(-[0-9a-fA-F]+){4}'))
                      THEN 'not_uuid' END,
        CASE WHEN (column_name IN ('id', 'vedtaksperiode_id')
                   OR column_name = 'fnr' AND table_name = 'legacy_persons') AND copies > 1
                 THEN 'duplicate' END]) AS violation
    FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies
        FROM cells)
)
SELECT table_name, coalesce(row_key, '') AS row_key, column_name, violation, count(*) AS row_count
FROM judged WHERE violation IS NOT NULL
GROUP BY 1, 2, 3, 4
