SELECT seq, msg_key, msg_value, arrived_at FROM message_log
