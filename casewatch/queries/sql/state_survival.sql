WITH lengths AS (
    SELECT state, coalesce(micros, epoch_us(TIMESTAMP '2024-04-15') - epoch_us(changed_at))
               AS length,
           count(*) AS stays, count(micros) AS closed
    FROM history WHERE changed_at >= '2024-02-19' AND changed_at < '2024-04-15'
    GROUP BY ALL
),
factors AS (
    SELECT *, 1 - closed / sum(stays) OVER (PARTITION BY state ORDER BY length DESC) AS factor
    FROM lengths
)
SELECT state, horizon_hours, sum(stays)::BIGINT AS stays,
       sum(if(length > horizon_hours * 3600000000, stays, 0))::BIGINT AS at_risk,
       product(if(length > horizon_hours * 3600000000, 1, factor)) AS survival
FROM (SELECT *, unnest([1, 12, 36, 72, 168]) AS horizon_hours FROM factors)
GROUP BY 1, 2
