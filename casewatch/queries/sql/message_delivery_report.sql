WITH overtaken AS (
    SELECT seq, changed_at,
           [epoch_us(changed_at), changed_nanos]
               < max([epoch_us(changed_at), changed_nanos]) OVER (PARTITION BY case_id ORDER BY seq)
               AS is_overtaken
    FROM changes
),
copies AS (
    SELECT *, msg_value IS NOT NULL AND seq > min(seq) OVER (PARTITION BY msg_value) AS is_copy
    FROM messages
)
SELECT arrived_local::DATE AS arrival_day, kind, count(*) AS messages,
       count(*) FILTER (seq IN (SELECT seq FROM problems)) AS invalid,
       count(*) FILTER (is_copy) AS resent,
       count(*) FILTER (arrived_local > changed_at + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (is_overtaken) AS out_of_order
FROM copies LEFT JOIN overtaken USING (seq)
GROUP BY 1, 2
