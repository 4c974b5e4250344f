WITH latest AS (
    SELECT doc ->> '/fødselsnummer' AS person_id, count(*) AS snapshots,
           max(seq) AS last_snapshot_seq,
           arg_max(arrived_local::DATE, seq) AS last_snapshot_day
    FROM valid WHERE kind = 'snapshot' GROUP BY 1
)
SELECT person_id, coalesce(snapshots, 0) AS snapshots, last_snapshot_seq, last_snapshot_day,
       count(seq) FILTER (last_snapshot_seq IS NULL OR seq > last_snapshot_seq) AS changes_since,
       last_snapshot_day IS NULL OR last_snapshot_day < '2024-03-16' AS overdue
FROM (SELECT person_id FROM stored_persons UNION SELECT person_id FROM changes
      UNION SELECT person_id FROM latest)
LEFT JOIN latest USING (person_id)
LEFT JOIN changes USING (person_id)
GROUP BY ALL
