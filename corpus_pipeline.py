"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and
the benchmark. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import jobs
from ledgerlake.llm.decontamination import decontaminate
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.secrets import mask_secrets
from ledgerlake.llm.stages import resume_stages, run_stages
from ledgerlake.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop mostly contaminated documents."""
    return _recompute_n_chars(
        decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return _recompute_n_chars(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its ids."""
    return jobs.pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory.

    Null and empty texts pass through every stage and are packed as just an end-of-document token.
    Duplicate rows are reduced to one. Extra columns are preserved until the packing stage, and
    empty input produces empty output.

    If `work_dir` is set, stage outputs are persisted there so an interrupted run can be resumed.
    """
    if work_dir is None:
        return run_stages(spark, sf_dir, STAGES)
    return resume_stages(spark, sf_dir, STAGES, work_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` if the column exists. Rows with null text keep their existing value."""
    if "n_chars" not in docs.columns:
        return docs
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(text_length, "n_chars"))
