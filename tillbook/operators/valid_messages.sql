SELECT * FROM $checked_messages WHERE len(failed_rules) = 0
