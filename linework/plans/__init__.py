"""End-to-end jobs over a folder of landing tables.

Each job is a function ``job(spark, tables_dir, ...)`` that reads the
landing tables it needs from ``tables_dir`` (``<name>.parquet`` each) and
returns its result as a DataFrame.  Jobs that export files take an output
folder; when none is given they write to a fresh folder under the session's
checkpoint folder and return the result read back from what they wrote.
"""
