WITH texts AS ${_message_texts}
SELECT message_id, publish_ts, valid.* EXCLUDE (id)
FROM raw_messages JOIN ${_valid_readings} valid ON id = message_id
