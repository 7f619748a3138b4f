SELECT value, "partition", "offset", "timestamp" FROM quote_messages
WHERE "timestamp" >= TIMESTAMPTZ '2025-04-04 16:00:00Z'
