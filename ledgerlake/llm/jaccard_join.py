"""Exact Jaccard self-join on word shingles, used to cluster near-duplicate documents.

A document's shingle set is its distinct n-grams of `width` words, or its whole text if it is
shorter. Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by their
64-bit hashes.

1. Generate PartEnum signatures for every document and count them across the corpus.
2. Prune sets with enough unique signatures to rule out a match, which is most of a corpus. The
   rest keep only the rarest signatures needed to find every match, and are deduplicated.
3. Verify the candidate pairs (sets that share a retained signature) by exact comparison.

Clustering does not need every edge. Each set is first compared with its pivots, the most typical
sets it shares signatures with, which connects a large group in linear work. After that, only
candidates still in different components are compared, in tiles that emit one edge per component
pair.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import tally
from ledgerlake.llm.frames import materialize
from ledgerlake.llm.partenum import PartEnum
from ledgerlake.llm.words import LOWERCASE_TRANSLATION, extend_hashes, mark_run_starts
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.ranking import top_k_per_key
from ledgerlake.sinks.scratch import materialize_result

_PIVOTS_PER_SET = 2
_SHINGLES_PER_TILE = 100_000
# Each set counts as at least this many shingles when sizing tiles, which also caps sets per tile.
_MIN_TILED_SIZE = 100
_SHINGLES_AT_ONCE = 2048
# Signatures keep this many bits beyond those needed to index them. Collisions only add candidates.
_SPARE_BITS = 12

_EXPLODE_SIGNATURES = "explode(signatures) AS signature"
_EDGE_COLUMNS = ["src", "dst", "similarity"]


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and the group's `component_id` for each input row.

    Documents are connected if their similarity is at least `threshold`, and `component_id` is the
    smallest ID in the connected component. Null texts and texts with no words match nothing.
    Duplicate rows get the same result. Rows with a null ID are matched but never supply a
    `component_id`. Other columns are ignored.
    """
    return materialize_result(
        lambda: _SelfJoin(docs, threshold, width).groups(), "groups"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest ID, with all its columns.

    Rows with a null ID cannot be distinguished, so all of them are kept.
    """
    groups = find_near_duplicate_groups(docs, threshold, width)
    representatives = groups.filter("doc_id = component_id").select("doc_id")
    deduplicated = docs.join(representatives, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a `doc_id` to `representative` mapping.

    Each pair has the representatives `left_id` < `right_id` and their `similarity`. A group of n
    near duplicates has up to n * n / 2 pairs, so prefer `find_near_duplicate_groups` unless every
    pair is needed.
    """
    self_join = _SelfJoin(docs, threshold, width)
    empty_labels = self_join.sets.selectExpr(
        "set_id AS node", "set_id AS component"
    ).limit(0)
    edges = self_join.links_across(empty_labels)
    for side in ("src", "dst"):
        edges = lookup(
            edges,
            self_join.sets.select("set_id", "doc_id").toDF(side, f"{side}_id"),
            side,
        )
    pairs = edges.selectExpr(
        "least(src_id, dst_id) AS left_id",
        "greatest(src_id, dst_id) AS right_id",
        "similarity",
    )
    representatives = self_join.members.groupBy("digest").agg(
        F.min("doc_id").alias("smallest")
    )
    return pairs, lookup(self_join.members, representatives, "digest").select(
        "doc_id", F.coalesce("smallest", "doc_id").alias("representative")
    )


class _SelfJoin:
    """Self-join state: `members` has one row per document, `sets` one per distinct candidate set."""

    def __init__(self, docs: DataFrame, threshold: float, width: int):
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        blocks, n_words = tally.build_word_blocks(docs, LOWERCASE_TRANSLATION)
        generator = _SignatureGenerator(
            PartEnum(self._threshold), width, n_words.bit_length() + _SPARE_BITS
        )
        n_shards = tally.estimate_shard_count(docs.sparkSession, 2 * n_words)
        features = tally.map_blocks(
            blocks,
            [
                tally.join_totals(
                    tally.explode_keys(blocks, generator.keys, n_shards), n_shards
                )
            ],
            generator.describe,
            "doc_id long, n_shingles long, digest binary, copies long, oddness double, "
            "signatures array<long>, shingles array<long>",
        )
        features, _ = materialize(features, "described")
        self.members = features.select("doc_id", "n_shingles", "digest", "copies")
        candidates = features.filter("oddness IS NOT NULL")
        distinct_sets = top_k_per_key(
            candidates, ["digest"], [F.asc_nulls_last("doc_id")], 1, "place"
        )
        sets_with_ids = distinct_sets.withColumn(
            "set_id", F.monotonically_increasing_id()
        )
        self.sets, _ = materialize(sets_with_ids, "sets")

    def groups(self) -> DataFrame:
        labels = connected_components(self.links_to_pivots())
        cross_edges = self.links_across(labels).select("src", "dst")
        if not cross_edges.isEmpty():
            labels = connected_components(labels.toDF("src", "dst").union(cross_edges))

        labelled_sets = self.labelled(labels).select("digest", "doc_id", "component")
        min_doc_ids = labelled_sets.groupBy("component").agg(
            F.min("doc_id").alias("doc_id")
        )
        component_ids = (
            lookup(labelled_sets.drop("doc_id"), min_doc_ids, "component")
            .select("digest", "doc_id")
            .unionByName(self.members.filter("copies > 1").select("digest", "doc_id"))
            .groupBy("digest")
            .agg(F.min("doc_id").alias("smallest"))
        )
        return lookup(self.members, component_ids, "digest").select(
            "doc_id",
            "n_shingles",
            F.coalesce("smallest", "doc_id").alias("component_id"),
        )

    def labelled(self, labels: DataFrame) -> DataFrame:
        """Add each set's `component` from `labels`, defaulting to its own `set_id`."""
        joined = self.sets.join(
            labels.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return joined.withColumn("component", F.coalesce("component", "set_id"))

    def links_to_pivots(self) -> DataFrame:
        """Return verified edges from each set to the most frequent pivots of its signatures.

        A signature's pivot is its set with the lowest `oddness` (fewest unique signatures).
        """
        postings = self.sets.selectExpr("set_id AS src", "oddness", _EXPLODE_SIGNATURES)
        pivots = (
            postings.groupBy("signature")
            .agg(F.min_by("src", "oddness").alias("dst"), F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        candidates = lookup(postings, pivots, "signature", "inner").filter("src != dst")
        pair_counts = candidates.groupBy("src", "dst").count()
        top_pivots = top_k_per_key(
            pair_counts, ["src"], [F.desc("count"), "dst"], _PIVOTS_PER_SET, "place"
        )
        pairs, _ = materialize(top_pivots.select("src", "dst"), "pairs")
        for side in ("dst", "src"):
            shingles = self.sets.select("set_id", "shingles").toDF(
                side, f"{side}_shingles"
            )
            pairs = lookup(pairs, shingles, side, "inner")
        overlap = F.size(F.array_intersect("src_shingles", "dst_shingles")).cast("long")
        size_sum = F.size("src_shingles").cast("long") + F.size("dst_shingles")
        return pairs.filter(
            _meets_threshold(self._threshold, overlap, size_sum)
        ).select("src", "dst")

    def links_across(self, labels: DataFrame) -> DataFrame:
        """Return an edge, with its `similarity`, for every pair of components with similar sets.

        Signatures with the same pivot and main component form one bucket, so sets that share many
        signatures are compared once per bucket. Every edge in a bucket has an endpoint outside the
        main component. Those sets are hash-partitioned across the rows of a grid and all sets
        across its columns, so each tile of the grid can be processed independently.
        """
        bucket_keys = ["pivot", "main"]
        is_outside_main = F.col("component") != F.col("main")
        may_match = _meets_threshold(
            self._threshold, F.col("shared"), F.expr("n_shingles + smallest")
        )
        postings = self._contested(self.labelled(labels)).filter(may_match)
        bucket_members = postings.select(
            *bucket_keys, "set_id", "component", "n_shingles"
        ).distinct()
        bucket_members, _ = materialize(bucket_members, "seats")
        tile_fraction = (
            F.greatest("n_shingles", F.lit(_MIN_TILED_SIZE)) / _SHINGLES_PER_TILE
        )
        tile_fraction = F.least(tile_fraction, F.lit(1))
        grids = bucket_members.groupBy(*bucket_keys).agg(
            _grid_size(
                F.sum(F.when(is_outside_main, tile_fraction).otherwise(0))
            ).alias("rows"),
            _grid_size(F.sum(tile_fraction)).alias("columns"),
        )
        tiles_expr = """inline(concat(
            transform(sequence(1, rows), k ->
                named_struct('row', k, 'column', pmod(hash(set_id), columns) + 1, 'asks', false)),
            transform(IF(component = main, array(), sequence(1, columns)), k ->
                named_struct('row', pmod(hash(set_id), rows) + 1, 'column', k, 'asks', true))))"""
        threshold = self._threshold

        def compare_tile(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, threshold)

        edges = (
            lookup(bucket_members, grids.filter("rows > 0"), bucket_keys, "inner")
            .join(self.sets.select("set_id", "shingles"), "set_id")
            .selectExpr(*bucket_keys, "set_id", "component", "shingles", tiles_expr)
            .groupBy(*bucket_keys, "row", "column")
            .applyInArrow(compare_tile, "src long, dst long, similarity double")
        )
        return materialize(edges.distinct(), "links")[0]

    def _contested(self, sets: DataFrame) -> DataFrame:
        """Return one row per (set, signature) for signatures that span multiple components.

        Each row has the signature's `main` component, the oddness of its `pivot`, its `smallest`
        set size, and the number of the set's shingles `shared` with any such set in another
        component. That count is an upper bound on the set's overlaps, which avoids comparing
        documents that only have a long passage in common.
        """
        postings = sets.selectExpr(
            "set_id", "n_shingles", "component", "oddness", _EXPLODE_SIGNATURES
        )
        signature_stats = (
            postings.groupBy("signature", "component")
            .agg(F.count("*"), F.min("n_shingles"), F.min("oddness"))
            .toDF("signature", "component", "holders", "smallest", "pivot")
            .groupBy("signature")
            .agg(
                F.max(F.struct("holders", "component"))["component"].alias("main"),
                F.min("pivot").alias("pivot"),
                F.min("smallest").alias("smallest"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
            .drop("components")
        )
        postings = lookup(
            postings.drop("oddness"), signature_stats, "signature", "inner"
        )
        postings, _ = materialize(postings, "contested")
        shingles = self.sets.join(
            postings.select("set_id", "component").distinct(), "set_id"
        )
        shingles = shingles.selectExpr(
            "set_id", "component", "explode(shingles) AS shingle"
        )
        shared_shingles = (
            shingles.groupBy("shingle")
            .agg(F.expr("min(component) != max(component) AS is_shared"))
            .filter("is_shared")
        )
        shared_counts = (
            lookup(shingles, shared_shingles, "shingle", "left_semi")
            .groupBy("set_id")
            .count()
        )
        return postings.join(shared_counts.toDF("set_id", "shared"), "set_id")


def _grid_size(tile_load: Column) -> Column:
    """Return the number of grid rows or columns. Small grids are split further for parallelism."""
    return F.ceil(F.greatest(tile_load, F.least(8 * tile_load, F.lit(16))))


def _meets_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
):
    """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare probe sets (`asks`) with the rest and return one edge per matching component pair."""
    ids, components, is_probe = (
        tile[name].to_numpy() for name in ("set_id", "component", "asks")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    codes = shingles.indices.to_numpy()
    set_indices = np.repeat(np.arange(len(ids)), sizes)

    # Compute overlaps as a product of two binary matrices, restricted to shingles on both sides.
    probe_counts = np.bincount(codes, is_probe[set_indices])
    is_shared = (probe_counts > 0) & (probe_counts < np.bincount(codes))
    set_indices = set_indices[is_shared[codes]]
    codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    rows = np.flatnonzero(is_probe)
    columns = np.flatnonzero(~is_probe)
    n_shared = int(is_shared.sum())
    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for offset in range(0, n_shared, _SHINGLES_AT_ONCE):
        incidence = np.zeros(
            (len(ids), min(_SHINGLES_AT_ONCE, n_shared - offset)), np.float32
        )
        in_batch = (codes >= offset) & (codes < offset + _SHINGLES_AT_ONCE)
        incidence[set_indices[in_batch], codes[in_batch] - offset] = 1
        overlap += (incidence[rows] @ incidence[columns].T).astype(np.int64)

    size_sum = sizes[rows, None] + sizes[columns]
    is_edge = _meets_threshold(threshold, overlap, size_sum) & (
        components[rows, None] != components[columns]
    )
    i, j = np.nonzero(is_edge)
    endpoints = np.column_stack([rows[i], columns[j]])
    _, first_idx = np.unique(np.sort(components[endpoints]), axis=0, return_index=True)
    edges = np.sort(ids[endpoints[first_idx]])
    overlap = overlap[i, j][first_idx]
    size_sum = size_sum[i, j][first_idx]
    return pa.table(
        [edges[:, 0], edges[:, 1], overlap / (size_sum - overlap)], _EDGE_COLUMNS
    )


class _SignatureGenerator:
    """Generates keys for a block of documents, then selects signatures using the key counts.

    The keys are each set's signatures, truncated to `bits` bits, and its digest, whose count is the
    number of copies of the set. Only digest keys have their lowest bit set.
    """

    def __init__(self, scheme: PartEnum, width: int, bits: int):
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        self._scheme, self._width = scheme, width
        self._mask = np.uint64(2**64 - 2 ** max(64 - bits, 1))

    def keys(self, block: tally.DocumentBlock) -> np.ndarray:
        return self._keys_of(self._signed(block))

    def describe(self, block: tally.DocumentBlock, totals: tally.TotalsLookup) -> dict:
        shingled_docs = self._signed(block)
        counts = totals(self._keys_of(shingled_docs))
        start = 0
        rows = []
        for shingles, digest, band_signatures in shingled_docs:
            if digest is None:
                rows.append((0, None, 0, None, None, None))
                continue
            end = start + 1 + sum(map(np.count_nonzero, band_signatures.values()))
            n_copies = counts[start]
            frequencies = counts[start + 1 : end]
            start = end
            join_keys = self._worth_joining(
                shingles, band_signatures, frequencies - n_copies
            )
            # The fractional part breaks ties between sets with the same number of unique signatures.
            oddness = (
                np.count_nonzero(frequencies == n_copies)
                + int.from_bytes(digest[:4]) / 2**32
            )
            candidate = (oddness, join_keys.view(np.int64), shingles.view(np.int64))
            rows.append(
                (
                    len(shingles),
                    digest,
                    n_copies,
                    *(candidate if len(join_keys) else [None] * 3),
                )
            )
        column_names = [
            "n_shingles",
            "digest",
            "copies",
            "oddness",
            "signatures",
            "shingles",
        ]
        return {"doc_id": block.ids, **dict(zip(column_names, zip(*rows)))}

    def _worth_joining(
        self, shingles: np.ndarray, band_signatures: dict, other_counts: np.ndarray
    ) -> np.ndarray:
        """Select the signatures needed to find all of a set's matches, by their counts in other sets."""
        selected = [np.zeros(0, np.uint64)]
        start = 0
        size = len(shingles)
        for band, signatures in band_signatures.items():
            rule_out = partial(self._scheme.rule_out, size=size, band=band)
            is_used = signatures != 0
            end = start + np.count_nonzero(is_used)
            frequencies = np.full(signatures.shape, np.iinfo(np.int64).max)
            frequencies[is_used], start = other_counts[start:end], end
            if rule_out(frequencies == 0):
                continue
            keys = signatures.ravel() & self._mask
            frequencies = frequencies.ravel()
            prefix = self._scheme.shortest_prefix(
                np.lexsort((keys, frequencies)), size, band
            )
            selected.append(
                keys[prefix[is_used.ravel()[prefix] & (frequencies[prefix] > 0)]]
            )
            if not rule_out(is_used):
                selected.append(self._scheme.element_signatures(shingles))
        return np.unique(np.concatenate(selected)) if len(selected) > 1 else selected[0]

    def _signed(
        self, block: tally.DocumentBlock
    ) -> list[tuple[np.ndarray, bytes | None, dict]]:
        """Return each document's sorted shingles, their digest, and their signatures by band."""
        bounds = block.bounds.tolist()
        lengths = np.diff(block.bounds)
        ngram_hashes = block.words
        short_doc_hashes = np.zeros(len(lengths), np.uint64)
        for length in range(1, self._width):
            short_doc_hashes[lengths == length] = ngram_hashes[
                block.bounds[:-1][lengths == length]
            ]
            ngram_hashes = extend_hashes(ngram_hashes[:-1], block.words[length:])
        shingled_docs = []
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if end - start >= self._width:
                sorted_hashes = np.sort(ngram_hashes[start : end - self._width + 1])
                shingles = sorted_hashes[mark_run_starts(sorted_hashes)]
            else:
                shingles = short_doc_hashes[i : i + (end > start)]
            bands = self._scheme.bands(len(shingles))
            band_signatures = {
                band: self._scheme.signatures(shingles, band) for band in bands
            }
            shingled_docs.append(
                (
                    shingles,
                    xxhash.xxh3_128_digest(shingles) if bands else None,
                    band_signatures,
                )
            )
        return shingled_docs

    def _keys_of(self, shingled_docs: list) -> np.ndarray:
        keys = [np.zeros(0, np.uint64)]
        for _, digest, band_signatures in shingled_docs:
            if digest is not None:
                keys.append(np.frombuffer(digest, np.uint64, 1) | np.uint64(1))
                keys.extend(
                    signatures[signatures != 0] & self._mask
                    for signatures in band_signatures.values()
                )
        return np.concatenate(keys)
