SELECT layer, message_id, topic, arrived_at, payload
FROM logged_messages
