"""Jobs: whole plans from stored tables to results, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the Parquet datasets ``works``, ``authorships``,
``raw_works`` and ``landed_files``.  Jobs that write return the written output read back.
"""
