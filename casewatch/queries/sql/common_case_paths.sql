SELECT path, count(*) AS case_count, count(*) / sum(count(*)) OVER () AS share,
       min(case_id) AS example_case_id
FROM (
    SELECT case_id, string_agg(state, '>' ORDER BY step) AS path
    FROM (SELECT case_id, state, min(step) AS step FROM history GROUP BY 1, 2)
    GROUP BY case_id
)
GROUP BY path
