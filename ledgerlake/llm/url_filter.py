"""Classify URLs with static rules, falling back to the labels of similar paths.

Each host's paths form a tree, which is reduced to templates in three steps:

1. Numbers and ids are replaced with `{n}` and `{id}`.
2. Segments that occur in few of the host's URLs at that depth are replaced with `{rare}`.
3. Sibling branches with similar rates of bad URLs are merged. The cluster with the most-labelled
   sibling becomes `*`, and every other cluster becomes `*name`, after its most-labelled branch.

A template is rejected if its smoothed bad-URL rate is high. Only SQL functions are used, and the
tree is built from counts per distinct path, so no task ever holds all of a host's URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import ascii_lower
from ledgerlake.llm.frames import materialize, with_struct_fields, left_join_results
from ledgerlake.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NUMBER = r"(?<=/)[0-9]++(?=[/.]|\z)"
_ID = r"(?<=/)(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{8,}+(?=[/.]|\z)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalizing paths and scoring templates.

    A segment needs `min_support` URLs to stay literal. Siblings with at least `min_labelled`
    labelled URLs merge if their bad-URL rates are within `max_z` standard errors. A template's rate
    is smoothed toward its host's, and the host's toward `base_rate`, with `smoothing` as the
    pseudocount.
    """

    min_support: int = 3
    min_labelled: int = 5
    max_z: float = 1.64
    smoothing: float = 2.0
    base_rate: float = 0.1
    reject_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each `url` in `pages` using the examples in `labels` (`url`, `is_bad`).

    Adds `host`, `path`, the longest matching `rule` (or null), the path's `template`, its `purity`
    and a `verdict`. A matching rule sets the verdict; otherwise it is "block" at or above
    `reject_purity` and "allow" below it. Ties in rule length are broken by list order. A URL that
    is null or has no "://" gets an empty host and path. Null labels are ignored, and rows are not
    deduplicated.
    """
    url = F.col("url")
    templates = learn_templates(pages, labels, settings)
    keyed_templates = templates.select(
        F.struct("host", "shape").alias("key"), "template", "purity"
    )
    scored_pages = left_join_results(
        pages,
        F.struct(extract_host(url).alias("host"), _normalize_path(url)),
        keyed_templates,
    )
    rule = match_longest_rule(url, rules)
    purity_verdict = F.when(F.col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    return with_struct_fields(
        scored_pages,
        F.struct(
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], purity_verdict).alias("verdict"),
        ),
    )


def learn_templates(
    pages: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `template` and `purity` per `host` and `shape` (a path with numbers and ids masked)."""
    url = F.col("url")
    all_urls = pages.select("url").unionByName(
        labels.select("url", "is_bad").filter("is_bad IS NOT NULL"),
        allowMissingColumns=True,
    )
    shape_counts = all_urls.groupBy(
        extract_host(url).alias("host"), _normalize_path(url)
    ).agg(
        F.expr("greatest(count_if(is_bad IS NULL), count(is_bad)) AS urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    shapes_with_id = shape_counts.withColumn(
        "shape_id", F.monotonically_increasing_id()
    )
    shapes, _ = materialize(
        shapes_with_id.withColumn("segments", F.split("shape", "/")), "shapes"
    )
    shapes, _ = materialize(_generalise_rare_segments(shapes, settings), "shapes")
    merged = _merge_siblings(shapes, settings).withColumn(
        "template", F.array_join("segments", "/")
    )
    shapes, _ = materialize(merged.drop("segments"), "shapes")

    def smooth_bad_rate(prior: Column | float) -> Column:
        pseudocount = settings.smoothing
        return (F.col("bad") + pseudocount * prior) / (F.col("labelled") + pseudocount)

    prior = smooth_bad_rate(settings.base_rate).alias("prior")
    host_priors = _sum_label_counts(shapes, "host").select("host", prior)
    purities = lookup(
        _sum_label_counts(shapes, "host", "template"), host_priors, "host"
    ).select("host", "template", smooth_bad_rate(F.col("prior")).alias("purity"))
    scored_shapes = lookup(shapes, purities, ["host", "template"])
    return scored_shapes.select("host", "shape", "template", "purity")


def extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def match_longest_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    host, path = extract_host(url), extract_path(url)
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _normalize_path(url: Column) -> Column:
    without_numbers = F.regexp_replace(extract_path(url), _NUMBER, "{n}")
    return F.regexp_replace(without_numbers, _ID, "{id}").alias("shape")


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _explode_path_segments(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per `segment`, with its `depth` and `parent` path hash."""
    nodes = F.transform(
        "segments",
        lambda segment, depth: F.struct(
            depth.alias("depth"),
            F.xxhash64(depth, F.slice("segments", 1, depth)).alias("parent"),
            segment.alias("segment"),
        ),
    )
    exploded = shapes.select(
        "shape_id", "host", "urls", "labelled", "bad", F.inline(nodes)
    )
    return exploded.filter("segment != ''")


def _generalise_rare_segments(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    keys = ["host", "depth", "segment"]
    nodes = _explode_path_segments(shapes).filter(
        ~F.col("segment").rlike(r"^\{(n|id)\}")
    )
    support = nodes.groupBy(*keys).agg(F.sum("urls").alias("support"))
    rare_segments = support.filter(F.col("support") < settings.min_support)
    rare_nodes = lookup(nodes, rare_segments, keys, "left_semi").withColumn(
        "wildcard", F.lit("{rare}")
    )
    return _with_wildcards(shapes, rare_nodes)


def _merge_siblings(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge sibling branches using leader clustering with a two-proportion z-test.

    Siblings are visited in descending order of label count, and each becomes a leader if it differs
    significantly from all earlier leaders. Branches with equal counts get the same result, so only
    distinct counts are collected per parent.
    """

    def has_similar_rate(left: Column, right: Column) -> Column:
        pooled_rate = (left["bad"] + right["bad"]) / (
            left["labelled"] + right["labelled"]
        )
        std_error = F.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / left["labelled"] + 1 / right["labelled"])
        )
        rate_diff = F.abs(
            left["bad"] / left["labelled"] - right["bad"] / right["labelled"]
        )
        return rate_diff <= settings.max_z * std_error

    def find_leader(branch: Column, leaders: Column) -> Column:
        return F.get(
            F.filter(leaders, lambda leader: has_similar_rate(branch, leader)), 0
        )

    def update_leaders(leaders: Column, branch: Column) -> Column:
        is_new_leader = find_leader(branch, leaders).isNull()
        return F.when(is_new_leader, F.array_append(leaders, branch)).otherwise(leaders)

    parent_keys = ["host", "parent"]
    nodes = _explode_path_segments(shapes)
    branches = _sum_label_counts(nodes, *parent_keys, "segment")
    branches = branches.filter(F.col("labelled") >= max(settings.min_labelled, 1))
    branch = F.struct("labelled", "bad", "segment")
    leaders = (
        branches.groupBy(*parent_keys, "labelled", "bad")
        .agg(F.max("segment").alias("segment"))
        .groupBy(*parent_keys)
        .agg(F.sort_array(F.collect_list(branch), asc=False).alias("ranked"))
        .select(
            *parent_keys,
            F.aggregate("ranked", F.slice("ranked", 1, 1), update_leaders).alias(
                "leaders"
            ),
        )
    )
    leader = find_leader(branch, F.col("leaders"))["segment"]
    wildcard_suffix = F.when(
        leader != F.col("leaders")[0]["segment"], leader
    ).otherwise("")
    merged = (
        lookup(branches, leaders, parent_keys, "inner")
        .filter(F.col("segment") != leader)
        .select(
            *parent_keys,
            F.concat(F.lit("*"), wildcard_suffix).alias("wildcard"),
            F.explode(F.array("segment", leader)).alias("segment"),
        )
        .distinct()
    )
    return _with_wildcards(
        shapes, lookup(nodes, merged, [*parent_keys, "segment"], "inner")
    )


def _with_wildcards(shapes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace segments in `shapes` with the `wildcard` of the matching row in `nodes`."""
    wildcard_by_depth = F.map_from_entries(
        F.collect_list(F.struct("depth", "wildcard"))
    )
    wildcards = nodes.groupBy("shape_id").agg(wildcard_by_depth.alias("wildcards"))
    segments = F.transform(
        "segments",
        lambda segment, depth: F.coalesce(
            F.try_element_at("wildcards", depth), segment
        ),
    )
    joined = shapes.join(wildcards, "shape_id", "left")
    return joined.withColumn("segments", segments).drop("wildcards")
