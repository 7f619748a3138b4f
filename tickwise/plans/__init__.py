"""End-to-end jobs and ready-to-run query plans over a folder of tables."""
