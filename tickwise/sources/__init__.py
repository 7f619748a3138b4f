"""Readers and writers: landed files, stored tables, the quote topic, relational stores."""
