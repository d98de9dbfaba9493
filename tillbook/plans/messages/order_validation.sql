SELECT message_id, len(failed_rules) = 0 AS is_valid, failed_rules FROM $checked_messages
