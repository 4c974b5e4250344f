SELECT state, coalesce(policy, 'night') AS policy, closed AS closed_stays,
       unclosed AS unclosed_stays,
       list_avg(lengths) AS mean_seconds, lengths[(closed * 50 + 99) // 100] AS p50_seconds,
       lengths[(closed * 90 + 99) // 100] AS p90_seconds,
       lengths[(closed * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT state, count(micros) AS closed, count(*) - count(micros) AS unclosed,
           list(micros / 1e6 ORDER BY micros) FILTER (micros IS NOT NULL) AS lengths
    FROM history GROUP BY state
)
LEFT JOIN state_policies USING (state)
