SELECT seq, msg_key, kind FROM messages WHERE kind IN ('change', 'discard', 'snapshot')
