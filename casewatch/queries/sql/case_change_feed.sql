SELECT seq, position, case_id, kind, effect, before.state AS state_before,
       after.state AS state_after
FROM effects
