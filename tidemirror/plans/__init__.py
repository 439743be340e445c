"""Named jobs: each builds one result DataFrame from a folder of tables.

Every job takes ``(spark, folder, ...)`` where ``folder`` holds the input
tables as ``<name>.parquet`` (``change_records``, ``table_specs``,
``member_base``, ``payload_archive``, ``offset_commits``).
"""
