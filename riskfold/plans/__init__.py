"""End-to-end jobs.  Each ``(spark, folder)`` function reads the tables in ``folder``."""
