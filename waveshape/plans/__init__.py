"""End-to-end jobs and the report functions of (spark, folder)."""
