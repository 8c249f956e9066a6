"""Jobs that run the operators with production settings on the tables in a corpus directory.

The directory holds `documents`, `pages`, `benchmark`, `labels` and `conversations` as Parquet tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.backoff import score_documents
from ledgerlake.llm.decontamination import find_contamination
from ledgerlake.llm.html_extraction import extract_main_text, learn_weights
from ledgerlake.llm.jaccard_join import find_near_duplicate_groups
from ledgerlake.llm.line_frequency import add_text_metrics, remove_frequent_lines
from ledgerlake.llm.packing import SequenceLimits, pack_examples
from ledgerlake.llm.secrets import PATTERN_KINDS, find_secrets
from ledgerlake.llm.tokenizing import tokenize, tokenize_conversations
from ledgerlake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from ledgerlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    match_longest_rule,
)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Words that mark a URL as gambling, adult content, drug spam or advertising.
UNWANTED_URL_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CHAT_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the purity of its path template.

    Templates are learned from URLs that contain an unwanted word or match a rule.
    """
    pages = read_table(spark, data_dir, "pages")
    url = F.col("url")
    has_unwanted_word = url.rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(UNWANTED_URL_WORDS)})(?![a-z])"
    )
    is_bad = has_unwanted_word | (
        match_longest_rule(url, URL_RULES)["verdict"] == BLOCK
    )
    verdicts = filter_urls(pages, pages.select(url, is_bad.alias("is_bad")), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` unless they are short, repetitive, or mostly host boilerplate."""
    metrics = remove_frequent_lines(
        add_text_metrics(read_table(spark, data_dir, "documents"))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        *("n_removed_lines", "n_removed_words"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that label their content."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def pack_documents(docs: DataFrame, keep_ids: bool) -> DataFrame:
    chunks = pack_examples(tokenize(docs.select("doc_id", "text")), keep_ids=keep_ids)
    return chunks.select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            F.col("example_tokens").alias("doc_tokens"),
        ),
        *("sequence_id", "offset", *["ids"] * keep_ids),
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations under token, segment and assistant-token limits and return placements."""
    examples = tokenize_conversations(read_table(spark, data_dir, "conversations"))
    return pack_examples(examples, ("conv_id", "part"), CHAT_LIMITS, keep_ids=False)


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, build_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a digest of the item IDs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
