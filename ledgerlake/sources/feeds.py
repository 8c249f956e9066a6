"""Sources of raw CDC messages, with one topic per source table."""

import math
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import TOPIC_PREFIX
from ledgerlake.sinks import files
from ledgerlake.sources.parquet import (
    UNLIMITED_FILE_AGE,
    MAX_BATCH_BYTES,
    stream_parquet,
)
from ledgerlake.tables import (
    BIGINT,
    FIRST_HASHED_OFFSET,
    OFFSET_BITS,
    STRING,
    TIMESTAMP,
    schema_of,
)

MESSAGE_SCHEMA = schema_of(topic=STRING, msg_offset=BIGINT, msg_value=STRING)
_ARCHIVE_SCHEMA = schema_of(
    topic=STRING, msg_offset=BIGINT, msg_value=STRING, msg_time=TIMESTAMP
)

# Parsing fewer messages than this does not justify the overhead of a separate task.
MESSAGES_PER_TASK = 1250


class Feed(Protocol):
    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream the table's messages from the earliest offset, using `MESSAGE_SCHEMA`."""


def repartition_messages(messages: DataFrame, max_batch_messages: int) -> DataFrame:
    """Repartition each micro-batch so that one task does not parse an entire topic partition."""
    max_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        math.ceil(max_batch_messages / MESSAGES_PER_TASK), max_partitions
    )
    return (
        messages.repartition(num_partitions, "msg_offset")
        if num_partitions > 1
        else messages
    )


@dataclass(frozen=True)
class KafkaFeed:
    """Feed that reads from Kafka. Requires the `spark-sql-kafka` package on the classpath.

    Expired offsets are skipped instead of failing ingestion; the feed health report shows the
    resulting gaps. `extra_options` are passed to the Kafka source unchanged.
    """

    servers: str
    topic_prefix: str = TOPIC_PREFIX
    max_batch_messages: int = 5000
    extra_options: dict[str, str] = field(default_factory=dict, repr=False)

    def options(self, table: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic_prefix + table,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.max_batch_messages),
            **self.extra_options,
        }

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        records = spark.readStream.load(format="kafka", **self.options(table))
        return repartition_messages(self.as_messages(records), self.max_batch_messages)

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        offset_expr = (
            f"shiftleft(bigint(`partition`), {OFFSET_BITS}) + `offset` AS msg_offset"
        )
        return records.selectExpr("topic", offset_expr, "string(value) AS msg_value")


@dataclass(frozen=True)
class ParquetArchiveFeed:
    """Feed that reads a Parquet archive of all topics, pruning by `topic` if partitioned on it.

    The archive has the `MESSAGE_SCHEMA` columns plus `msg_time`, the broker arrival timestamp.
    """

    path: str
    topic_prefix: str = TOPIC_PREFIX
    max_batch_bytes: int = MAX_BATCH_BYTES

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        return self.stream_of(spark, table)

    def stream_of(self, spark: SparkSession, *tables: str) -> DataFrame:
        """Return the messages for all `tables` as a single stream."""
        # Spark puts partition columns last, even if they only appear in later files.
        schema = schema_of(msg_offset=BIGINT, msg_value=STRING, topic=STRING)
        messages = stream_parquet(spark, self.path, schema, self.max_batch_bytes)
        topics = [self.topic_prefix + table for table in tables]
        return messages.filter(F.col("topic").isin(topics)).select(
            *MESSAGE_SCHEMA.names
        )

    def is_by_topic(self, spark: SparkSession) -> bool:
        return files.glob_exists(spark, f"{self.path}/topic=*")

    def read(self, spark: SparkSession, *tables: str) -> DataFrame:
        """Read the messages for `tables` as a batch DataFrame and add a `table_name` column."""
        messages = spark.read.schema(_ARCHIVE_SCHEMA).parquet(self.path)
        topics = [self.topic_prefix + table for table in tables]
        table_name = F.substr("topic", F.lit(len(self.topic_prefix) + 1))
        return messages.filter(F.col("topic").isin(topics)).withColumn(
            "table_name", table_name
        )


@dataclass(frozen=True)
class TextFileFeed:
    """Feed that reads text files with one message per line, from one subdirectory per table.

    Lines have no topic offset, so a hash of the line is used instead: duplicates share an offset,
    and ties between changes to a record in the same millisecond are broken deterministically.
    Hashed offsets start at `FIRST_HASHED_OFFSET` so that their gaps are not mistaken for data loss.
    """

    path: str
    max_batch_files: int = 1000

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": self.max_batch_files,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        return (
            spark.readStream.options(**limits)
            .text(f"{self.path}/{table}")
            .select(
                F.lit(TOPIC_PREFIX + table).alias("topic"),
                F.expr(
                    f"(xxhash64(value) >>> 2) + {FIRST_HASHED_OFFSET} AS msg_offset"
                ),
                F.col("value").alias("msg_value"),
            )
        )
