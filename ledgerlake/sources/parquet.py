"""Streaming Parquet source."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sinks import files

# A micro-batch reads whole files up to this total size, and always at least one file.
MAX_BATCH_BYTES = 256 * 2**30

# By default, the file source ignores new files modified more than a week before the latest one,
# which would skip restored or copied data.
UNLIMITED_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    **options: str | bool,
) -> DataFrame:
    """Stream a Parquet file or directory, reading existing data first and then any new files."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    limits = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": UNLIMITED_FILE_AGE}
    return spark.readStream.schema(schema).options(**limits, **options).parquet(path)
