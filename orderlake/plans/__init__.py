"""Reports and load jobs.  Each module offers DataFrame-level functions and
``job(spark, source_dir)`` wrappers that read the raw tables from a folder."""
