SELECT * FROM (
    SELECT DISTINCT vedtaksperiode_id AS case_id, fnr AS person_id,
           organisasjonsnummer AS employer_id,
           tilstand AS state, skal_reberegnes AS needs_recompute, opprettet AS created_at,
           endringstidspunkt AS changed_at, endringstidspunkt_nanos AS changed_nanos,
           strftime(neste_paminnelsetidspunkt, '%Y-%m-%d %H:%M:%S.%f') AS next_reminder_at,
           antall_ganger_paminnet AS reminder_count, data AS payload
    FROM legacy_cases
)
WHERE COLUMNS(*) IS NOT NULL AND length(person_id) <= 32 AND length(employer_id) <= 32
  AND length(case_id) <= 64 AND length(state) <= 64 AND json_valid(payload)
QUALIFY count(*) OVER (PARTITION BY case_id) = 1
