"""End-to-end jobs. Every ``run_*`` function takes ``(spark, root)``, where
``root`` is the folder holding the input tables, and returns a DataFrame."""
