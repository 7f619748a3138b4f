SELECT value FROM quote_messages
