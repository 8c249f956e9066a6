SELECT topic, msg_offset, reason, msg_value FROM screened_messages WHERE reason IS NOT NULL
