"""Detect each file's license, from its own text or from the nearest licensed ancestor folder.

Headers and license files are matched to templates by TF-IDF cosine similarity. Vectors are stored
as (passage, term, weight) rows, so a dot product is a join on term. A passage is pruned before
vectorization only if its missing terms prove that no template can reach the similarity threshold.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import find_all, index_range, let
from ledgerlake.llm.frames import materialize, left_join_results
from ledgerlake.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.ranking import top_k_per_key

MAX_TEMPLATE_CHARS = 16 << 20

_TERM = r"[0-9]++(?:\.[0-9]++)?|\p{L}++"
# Paragraphs with these keywords are concatenated into an extra passage. They never exclude one.
_CLAUSE_WORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "released under",
)
_LICENSE_FILE = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[^/.]*)?(?:\.(?:txt|md|rst))?\z"
)
_SENTENCE_END = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
# A line containing only whitespace and comment markers.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add `license`, `similarity` and `license_path` columns to `files` (`path`, `text`).

    A header is any sentence or paragraph anywhere in the text, or the concatenation of paragraphs
    that look like license clauses. Files named LICENSE, COPYING or similar are also matched as a
    whole, and every file under their folder inherits that license unless it has a closer one.
    `license_path` is the file where the license was found. All three columns are null if there is
    no license.

    `templates` are (license, text) pairs totalling at most `MAX_TEMPLATE_CHARS` characters. Multiple
    matches are ranked by matched weight, with ties broken by license name. Null texts have no
    header, null paths inherit nothing, and duplicate rows get the same result.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"need templates, of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    names, texts = zip(*templates)
    template_table = pa.table(
        {"template": range(len(names)), "license": names, "text": texts}
    )
    template_terms = _count_terms(
        files.sparkSession.createDataFrame(template_table), "template", "license"
    )
    idf = _compute_idf(files, template_terms.select("term"))
    template_terms = idf.join(F.broadcast(template_terms), "term").withColumn(
        "expected", _tf_idf_weight()
    )
    template_terms, _ = materialize(template_terms.drop("count"), "vectors")
    prefilter_terms = _select_prefilter_terms(template_terms, min_similarity)

    join_key = F.struct("path", F.xxhash64("text").alias("content"))
    keyed_files = files.select(join_key.alias("key"), "text")
    passages = _extract_candidate_headers(
        F.col("key.path"), F.col("text"), prefilter_terms
    )
    headers = keyed_files.withColumn("text", F.explode(passages))
    headers, _ = materialize(
        headers.withColumn("passage", F.unhex(F.md5("text"))), "headers"
    )

    matches = _match_best_templates(headers, template_terms.drop("rarity"), idf)
    matches = matches.filter(F.col("similarity") >= min_similarity)
    is_rights_reserved = F.col("license") == RIGHTS_RESERVED
    match_order = [
        is_rights_reserved,
        F.desc("evidence"),
        "license",
        F.desc("similarity"),
    ]
    matched_headers = lookup(headers.drop("text"), matches, "passage", "inner")
    direct_licenses = top_k_per_key(matched_headers, ["key"], match_order, 1, "place")
    direct_licenses, _ = materialize(
        direct_licenses.withColumn("license_path", F.col("key.path")), "licensed"
    )

    finding = F.struct("license", "similarity", "license_path")
    license_files = direct_licenses.filter(F.col("license_path").rlike(_LICENSE_FILE))
    license_files = license_files.withColumn("ancestor", _folder(F.col("license_path")))
    folder_licenses = top_k_per_key(
        license_files, ["ancestor"], [*match_order, "license_path"], 1, "place"
    )
    file_folders = keyed_files.select(
        "key", _folder(F.col("key.path")).alias("folder")
    ).distinct()
    inherited_licenses = _nearest(
        file_folders, folder_licenses.select("ancestor", finding.alias("inherited"))
    )
    results = (
        lookup(file_folders, inherited_licenses, "folder")
        .join(direct_licenses.select("key", finding.alias("own")), "key", "left")
        .select("key", F.coalesce("own", "inherited").alias("finding"))
    )
    return left_join_results(files, join_key, results.select("key", "finding.*"))


def _select_prefilter_terms(
    template_terms: DataFrame, min_similarity: float
) -> list[str]:
    """Return the prefilter terms: a passage needs at least one to reach `min_similarity`.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the norm of the template's shared
    terms divided by the norm of all its terms. Each template's most common terms can therefore be
    dropped as long as their combined bound stays below the threshold.
    """
    template_window = Window.partitionBy("template")
    squared_weight = F.col("expected") ** 2
    running_sum = F.sum(squared_weight).over(template_window.orderBy("rarity", "term"))
    bounds = template_terms.withColumn(
        "bound", F.sqrt(running_sum / F.sum(squared_weight).over(template_window))
    )
    # The tolerance accounts for similarities being rounded.
    prefilter_terms = (
        bounds.filter(F.col("bound") >= min_similarity - 1e-6).select("term").distinct()
    )
    return sorted(term for (term,) in prefilter_terms.collect())


def _extract_candidate_headers(
    path: Column, text: Column, prefilter_terms: list[str]
) -> Column:
    def may_match(passage: Column) -> Column:
        return F.exists(
            _extract_terms(passage), lambda term: term.isin(prefilter_terms)
        )

    # A license's clauses are often separate paragraphs, so also match their concatenation.
    def append_joined_clauses(paragraphs: Column) -> Column:
        clause_groups = (
            F.filter(paragraphs, predicate)
            for predicate in (may_match, _has_clause_word)
        )
        return F.concat(
            paragraphs,
            F.array(*(F.array_join(clauses, "\n") for clauses in clause_groups)),
        )

    passages = F.concat(
        F.split(text, _SENTENCE_END),
        let(F.split(text, _PARAGRAPH_END), append_joined_clauses),
        F.array(F.when(path.rlike(_LICENSE_FILE), text)),
    )
    return F.when(may_match(text), F.filter(F.array_distinct(passages), may_match))


def _has_clause_word(paragraph: Column) -> Column:
    return let(
        F.lower(paragraph), lambda text: reduce(or_, map(text.contains, _CLAUSE_WORDS))
    )


def _extract_terms(text: Column | str) -> Column:
    return find_all(F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), _TERM)


def _tf_idf_weight() -> Column:
    return (1 + F.log("count")) * F.col("rarity")


def _match_best_templates(
    headers: DataFrame, template_terms: DataFrame, idf: DataFrame
) -> DataFrame:
    """Return the `license` and `similarity` of the best template for each distinct `passage`."""

    def compute_norms(vectors: DataFrame, key: str, weight_col: str) -> DataFrame:
        return vectors.groupBy(key).agg(
            F.sqrt(F.sum(F.col(weight_col) ** 2)).alias(f"{key}_norm")
        )

    passage_terms, _ = materialize(
        _count_terms(headers.dropDuplicates(["passage"]), "passage"), "terms"
    )
    with_idf = lookup(passage_terms, idf, "term", "inner")
    passage_terms, _ = materialize(
        with_idf.select("passage", "term", _tf_idf_weight().alias("weight")), "vectors"
    )
    template_terms = template_terms.join(
        compute_norms(template_terms, "template", "expected"), "template"
    )
    similarities = (
        passage_terms.join(F.broadcast(template_terms), "term")
        .groupBy("passage", "template", "license", "template_norm")
        .agg(F.sum(F.col("weight") * F.col("expected")).alias("product"))
        .join(compute_norms(passage_terms, "passage", "weight"), "passage")
        # Round so that floating-point summation order does not decide ties.
        .selectExpr(
            "passage",
            "license",
            "round(product / passage_norm / template_norm, 9) AS similarity",
            "round(product / passage_norm, 6) AS evidence",
        )
    )
    match_order = [F.desc("similarity"), "license", "evidence"]
    return top_k_per_key(similarities, ["passage"], match_order, 1, "place")


def _compute_idf(files: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the smoothed inverse document frequency (`rarity`) of each term in either input."""
    file_terms = files.select(
        F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
    )
    doc_frequencies = (
        file_terms.selectExpr("term", "1 AS files")
        .union(terms.selectExpr("term", "0"))
        .groupBy("term")
        .agg(F.sum("files").alias("files"))
    )
    idf = 1 + F.log((1 + files.count()) / (1 + F.col("files")))
    return materialize(doc_frequencies.select("term", idf.alias("rarity")), "terms")[0]


def _count_terms(passages: DataFrame, *keys: str) -> DataFrame:
    terms = passages.select(*keys, F.explode(_extract_terms("text")).alias("term"))
    return terms.groupBy(*keys, "term").count()


def _folder(path: Column) -> Column:
    """Return the parent folder with its trailing slash, or an empty string for top-level files."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def _nearest(file_folders: DataFrame, folder_licenses: DataFrame) -> DataFrame:
    """Resolve each `folder`'s license from its deepest licensed `ancestor`, including itself."""
    ancestors = let(
        find_all(F.col("folder"), "[^/]*+/"),
        lambda segments: F.transform(
            index_range(F.size(segments) + 1),
            lambda depth: F.array_join(F.slice(segments, 1, depth), ""),
        ),
    )
    folder_ancestors = (
        file_folders.select("folder")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        lookup(folder_ancestors, folder_licenses, "ancestor", "inner")
        .groupBy("folder")
        .agg(F.max_by("inherited", F.length("ancestor")).alias("inherited"))
    )
