SELECT seq, case_id, state, micros AS elapsed_micros,
       sum(if(isodow(day) > 5, 0,
              greatest(0, epoch_us(least(left_at, day + INTERVAL '20:59:59'))
                          - epoch_us(greatest(changed_at, day + INTERVAL 6 HOUR)))))::BIGINT
                              AS open_micros
FROM (
    SELECT *, unnest(generate_series(changed_at::DATE::TIMESTAMP, left_at, INTERVAL 1 DAY)) AS day
    FROM history JOIN state_policies USING (state)
    WHERE policy = 'business'
)
GROUP BY ALL
