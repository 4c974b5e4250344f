WITH training AS (SELECT state, next_state FROM history WHERE left_at < '2024-04-01'),
vocabulary AS (SELECT state FROM training UNION SELECT next_state FROM training),
scored AS (
    SELECT case_id,
           -ln((coalesce(seen, 0) + 1) / (coalesce(exits, 0) + 1 + (SELECT count(*)
               FROM vocabulary))) AS surprise
    FROM history
    LEFT JOIN (SELECT state, next_state, count(*) AS seen FROM training GROUP BY ALL)
        USING (state, next_state)
    LEFT JOIN (SELECT state, count(*) AS exits FROM training GROUP BY ALL) USING (state)
    WHERE left_at >= '2024-04-01'
)
SELECT case_id, count(*) AS moves, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored
GROUP BY case_id
