SELECT reminder_id, r.case_id, r.state, sent_at,
       seq AS delete_seq, kind AS delete_kind, arrived_local AS deleted_at
FROM reminders r JOIN mutations m ON m.case_id = r.case_id AND arrived_local <= sent_at
QUALIFY row_number() OVER (PARTITION BY reminder_id ORDER BY seq DESC, position DESC) = 1
    AND action = 'delete'
