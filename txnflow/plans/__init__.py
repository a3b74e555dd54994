"""End-to-end jobs: each takes ``(spark, folder)`` and returns the job's result DataFrame.

``folder`` holds the stored tables as ``{name}.parquet``. Jobs that write tables put them under
the session's shared checkpoint folder and return the table as read back.
"""
