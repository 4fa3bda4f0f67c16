"""End-to-end jobs. Each takes ``(spark, root)``, where ``root`` is the folder
holding the raw tables, and returns a DataFrame."""
