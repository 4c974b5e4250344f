"""Entry points that run each job and report on a directory of tables: ``query(spark, data_dir)``.

The directory is never modified. A job that writes gets a fresh site in the session's shared
directory, seeded from the stored tables, and the query returns the job's output. Deadlines that may
fall in the year 9999 are returned as strings. Times default to the data period in ``dataset``.
"""
