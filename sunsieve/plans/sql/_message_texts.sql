-- Each distinct message as text; null if it is not UTF-8.
SELECT DISTINCT message_id AS id, try(decode(payload)) AS text FROM raw_messages
