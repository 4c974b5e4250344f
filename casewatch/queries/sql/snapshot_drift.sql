WITH listed AS (
    SELECT seq, case_id, first(before ORDER BY position) AS old,
           last(after ORDER BY position) AS new
    FROM effects WHERE kind = 'snapshot' GROUP BY ALL
)
SELECT seq, doc ->> '/fødselsnummer' AS person_id, count(case_id) AS listed,
       count(*) FILTER (old IS NULL AND new IS NOT NULL) AS added,
       count(*) FILTER (old.state <> new.state) AS corrected,
       count(*) FILTER (old.state = new.state AND (old.changed_at <> new.changed_at
                        OR old.changed_nanos <> new.changed_nanos)) AS refreshed,
       count(*) FILTER (old IS NOT NULL AND new IS NULL) AS removed
FROM valid LEFT JOIN listed USING (seq)
WHERE kind = 'snapshot'
GROUP BY 1, 2
