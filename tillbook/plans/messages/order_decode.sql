SELECT * EXCLUDE (partition_id, log_offset, received_at, payload, wall_time) FROM $decoded_messages
