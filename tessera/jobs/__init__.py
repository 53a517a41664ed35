"""Report entry points.

Every function here takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` with declared schemas, and returns the report as a DataFrame.  Jobs whose
result is a table for others also write it, to the folder given or to a new one of the run.
"""
