SELECT value, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM quote_messages
