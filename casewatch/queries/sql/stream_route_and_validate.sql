SELECT seq, m.kind, if(seq IN (SELECT seq FROM problems), 'quarantine', 'accepted') AS destination,
       (count(*) FILTER (action = 'upsert'))::INT AS upserts,
       (count(*) FILTER (action = 'delete'))::INT AS deletes
FROM messages m LEFT JOIN mutations USING (seq)
WHERE m.kind IN ('change', 'discard', 'snapshot')
GROUP BY 1, 2
