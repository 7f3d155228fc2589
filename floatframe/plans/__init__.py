"""Ready-to-run jobs: each wires sources, operators and sinks into a function of ``(spark, data_dir)``.

``data_dir`` is a store or a directory of ``<table>.parquet`` files, and is treated as read-only. Jobs that write
take an ``output`` directory, which defaults to a new one in the shared scratch space. Each module has a companion
``*_sql.py`` with equivalent DuckDB queries, which the tests use as reference results.
"""
