SELECT policy, isodow(first_at)::INT AS day_of_week, hour(first_at)::INT AS hour_of_day,
       sum(1 / draws) AS expected
FROM (
    SELECT policy, first_at, count(*) OVER (PARTITION BY seq) AS draws
    FROM history h JOIN allowed a ON a.state = h.state AND base = changed_at
        AND nanos = changed_nanos
    WHERE h.state NOT IN (FROM terminal) AND policy <> 'never'
)
GROUP BY ALL
