SELECT reminder_id, r.case_id, sent_at, r.state AS reminded_state, h.state AS actual_state,
       h.changed_at AS actual_since, h.arrived_local <= sent_at AS had_arrived
FROM reminders r
JOIN history h ON h.case_id = r.case_id AND h.changed_at <= sent_at
    AND sent_at < coalesce(h.left_at, 'infinity')
WHERE h.changed_at > r.changed_at AND h.state <> r.state
