SELECT seq, position, case_id, effect, shown.state, shown.changed_at, shown.changed_nanos
FROM (SELECT *, if(effect = 'deleted', before, after) AS shown FROM effects)
WHERE effect IN ('inserted', 'replaced', 'deleted')
