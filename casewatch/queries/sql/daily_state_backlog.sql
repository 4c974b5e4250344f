WITH days AS (
    SELECT day::DATE AS report_day,
           (SELECT max(seq) FROM messages WHERE arrived_local::DATE <= day) AS last_seq
    FROM range(TIMESTAMP '2024-02-19', TIMESTAMP '2024-04-15', INTERVAL 1 DAY) calendar(day)
),
standing AS (
    SELECT report_day, case_id, last(after.state ORDER BY step) AS state
    FROM days JOIN replayed ON seq IS NULL OR seq <= last_seq
    GROUP BY 1, 2
)
SELECT report_day, state, count(*) AS case_count FROM standing WHERE state IS NOT NULL GROUP BY ALL
