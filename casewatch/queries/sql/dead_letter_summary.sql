SELECT kind, regexp_replace(path, '\[\d+]', '[]', 'g') AS field, problem,
       count(DISTINCT seq) AS messages, min(arrived_local)::DATE AS first_day,
       max(arrived_local)::DATE AS last_day, max(seq) AS latest_seq
FROM problems JOIN messages USING (seq, kind)
GROUP BY 1, 2, 3
