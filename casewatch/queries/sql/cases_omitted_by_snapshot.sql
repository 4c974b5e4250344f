WITH latest AS (
    SELECT doc ->> '/fødselsnummer' AS person_id, max(seq) AS snapshot_seq,
           try_cast(arg_max(doc ->> '/@opprettet', seq)[:26] AS TIMESTAMP) AS snapshot_at
    FROM valid WHERE kind = 'snapshot' GROUP BY 1
)
SELECT case_id, person_id, state, changed_at, snapshot_seq, snapshot_at
FROM final_cases c JOIN latest USING (person_id)
WHERE changed_at < snapshot_at
  AND NOT EXISTS (FROM mutations m WHERE m.seq = snapshot_seq AND m.case_id = c.case_id)
