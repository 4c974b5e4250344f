WITH ends AS (
    SELECT week, max(max(seq)) OVER (ORDER BY week) AS last_seq
    FROM (SELECT seq, date_trunc('week', arrived_local)::DATE AS week FROM messages)
    GROUP BY week
),
weeks AS (SELECT *, lag(last_seq, 1, -9223372036854775807) OVER (ORDER BY week) AS after_seq
    FROM ends),
touched AS (
    SELECT week, case_id, first(before ORDER BY step) AS old, last(after ORDER BY step) AS new
    FROM weeks JOIN effects ON seq > after_seq AND seq <= last_seq
    GROUP BY ALL
),
counted AS (
    SELECT week, last_seq,
           (SELECT count(*) FROM message_log WHERE seq > after_seq AND seq <= last_seq) AS messages,
           count(*) FILTER (old IS NULL AND new IS NOT NULL) AS added,
           count(*) FILTER (old.state <> new.state OR old.changed_at <> new.changed_at
                            OR old.changed_nanos <> new.changed_nanos) AS changed,
           count(*) FILTER (old IS NOT NULL AND new IS NULL) AS removed
    FROM weeks LEFT JOIN touched USING (week)
    GROUP BY week, last_seq, after_seq
)
SELECT *, ((SELECT count(*) FROM stored_cases) + sum(added - removed) OVER (ORDER BY week))::BIGINT
              AS case_count
FROM counted
