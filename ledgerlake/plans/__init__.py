"""Named jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Reports read either a CDC log export or a lake maintained by the daily run. Jobs read an export and
write to `lake_dir`, which defaults to a new scratch directory. Their results are read back from
the output tables.
"""
