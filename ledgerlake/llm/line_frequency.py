"""Quality rules: removing the lines that a host repeats across documents, and measuring repetition.

Menus, signatures and notices show in how many documents of one host they stand. All of this is SQL
functions. Lines are counted by their hashes, and texts are only shuffled if the cleaned text is
asked for. Words are the runs between ASCII white space, and lines end at "\\n".
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import find_all, index_range, let
from ledgerlake.llm.frames import materialize, with_struct_fields, left_join_results
from ledgerlake.operators.joins import lookup

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate, and when a document has lost too much.

    A line goes if more than `max_documents` documents of its host have it, or more than
    `max_host_share` of them and at least `min_documents`. A document that loses lines is depleted
    if more than `max_removed_share` of its words go, or fewer than `min_words_left` stay.
    """

    max_documents: int = 6
    max_host_share: float = 0.05
    min_documents: int = 3
    max_removed_share: float = 0.5
    min_words_left: int = 30


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines`, `n_removed_words`, and whether the row is `depleted`.

    Lines are compared in lower case, with numbers and spacing evened out. Lines without a word
    stay. Null hosts form one host. Rows that are equal in id, host and text count as one document
    and get the same result. A null text stays null, loses nothing and is not depleted.
    """
    text = F.col("text")
    host_hash = F.xxhash64(F.isnull(host), host)
    key = F.struct("doc_id", F.xxhash64(host_hash, text).alias("content"))
    hashed = docs.select(
        key.alias("key"), host_hash.alias("host"), _parse_lines(text).alias("lines")
    )
    documents, _ = materialize(hashed.dropDuplicates(["key"]), "lines")

    total = F.aggregate("lines.words", F.lit(0).cast("long"), lambda a, b: a + b)
    lines = documents.withColumn("total", total).select(
        "key", "host", "total", F.inline("lines")
    )
    removed = F.sum("words")
    left = F.max("total") - F.sum("words")
    loses_most = removed > limits.max_removed_share * F.max("total")
    loss = F.struct(
        F.collect_list("number").alias("numbers"),
        removed.alias("words"),
        (loses_most | (left < limits.min_words_left)).alias("depleted"),
    )
    losses = (
        lookup(
            lines,
            _find_frequent_lines(documents, limits),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("key")
        .agg(loss.alias("depleted"))
    )

    loss = F.col("depleted")
    rest = let(
        F.split(text, "\n"),
        lambda every: F.transform(
            F.array_except(index_range(F.size(every)), loss["numbers"]),
            lambda number: every[number],
        ),
    )
    cleaned = left_join_results(docs, key, losses).withColumns(
        {
            "clean_text": F.when(loss.isNull(), text).otherwise(
                F.array_join(rest, "\n")
            ),
            "n_removed_lines": F.coalesce(F.array_size(loss["numbers"]), F.lit(0)).cast(
                "long"
            ),
            "n_removed_words": F.coalesce(loss["words"], F.lit(0)),
        }
    )
    return cleaned.withColumn("depleted", F.coalesce(loss["depleted"], F.lit(False)))


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add counts that each `text` yields on its own; all are 0 for a null or empty one.

    They are `n_words`; `word_chars`, the code points in words; `n_symbols`, of "#*$%&|<>";
    `n_dup_lines`, the lines with a word that equal an earlier line; and `n_repeat_words`, the words
    in any run of three that occurs more than once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def measures(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                lines, lambda some: F.size(some) - F.size(F.array_distinct(some))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, let(find_all(text, _WORD), measures))


def _parse_lines(text: Column) -> Column:
    """The `number`, the hash of the normal form and the count of `words` of each line with any."""

    def described(words: Column, number: Column) -> Column:
        normal = F.regexp_replace(F.lower(F.array_join(words, " ")), "[0-9]+", "0")
        return F.struct(
            number.alias("number"),
            F.xxhash64(normal).alias("line"),
            F.size(words).alias("words"),
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    words = F.transform(lines, lambda line: find_all(line, _WORD))
    return F.filter(F.transform(words, described), lambda line: line["words"] > 0)


def _find_frequent_lines(documents: DataFrame, limits: LineLimits) -> DataFrame:
    holders = documents.selectExpr(
        "host", "explode(array_distinct(lines.line)) AS line"
    )
    count = F.col("count")
    repeated = holders.groupBy("host", "line").count()
    repeated = repeated.filter(
        count >= min(limits.min_documents, limits.max_documents + 1)
    )
    hosts = documents.groupBy("host").agg(F.count("*").alias("documents"))
    return lookup(repeated, hosts, "host", "inner").filter(
        (count > limits.max_documents)
        | (count > limits.max_host_share * F.col("documents"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the runs of three words puts equal ones side by side."""

    def run(start: Column) -> Column:
        three = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(three.alias("words"), start.alias("start"))

    def covered(runs: Column) -> Column:
        repeated = F.filter(
            runs,
            lambda one, k: (one["words"] == F.get(runs, k - 1)["words"])
            | (one["words"] == F.get(runs, k + 1)["words"]),
        )
        places = F.transform(
            repeated, lambda one: F.sequence(one["start"], one["start"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(places)))

    return let(F.sort_array(F.transform(index_range(F.size(words) - 2), run)), covered)
