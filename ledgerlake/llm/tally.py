"""Count hashed keys, such as n-grams, across a corpus and join the counts back to it.

In relational terms the keys are exploded, grouped into a count table, joined to that table, and
regrouped by document. With one row per key, these shuffles would be over ten times the size of the
text. Documents are therefore batched into blocks, and each row stores all of a block's keys for one
hash range (shard) in a compressed column:

    blocks --explode_keys--> (shard, block, keys, counts)
           --join_totals---> (block, shard, totals)         grouped by shard
           --map_blocks----> results                        grouped by block

Keys are pre-aggregated within each block, so hot keys do not skew the shards. Totals are returned
in key order, so neither keys nor document ids need to be shuffled back.

The shard count grows with the corpus while the block size is fixed, so eventually each row would
hold a single key. Above `MAX_FAN_OUT` shards, blocks therefore partition their keys into wider
ranges. Rows from many blocks in one range are aggregated into a bundle, which is shuffled to the
shards like a block and then distributes the totals back to its source blocks. This multi-level
aggregation produces the same counts while keeping row and group sizes bounded.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.llm.frames import split_batches_by_size, materialize
from ledgerlake.llm.words import mark_run_starts, split_words
from ledgerlake.operators.frames import union_all

KEYS_PER_SHARD = 2_000_000
# Maximum number of rows that a block or bundle partitions its keys into.
MAX_FAN_OUT = 8192

_KEYS_SCHEMA = "shard long, block long, keys binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, totals binary"


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of whole documents, where `ids[k]` has word hashes `words[bounds[k]:bounds[k + 1]]`."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray


# Maps all the keys exploded from a block, passed in any order, to their corpus-wide counts.
TotalsLookup = Callable[[np.ndarray], np.ndarray]


def build_word_blocks(docs: DataFrame, translation: bytes) -> tuple[DataFrame, int]:
    """Return the documents as a table of numbered blocks, along with the total word count.

    The table is materialized so that blocks are stable across downstream tasks and retries.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = split_words(batch["text"], translation)
            # Assign small codes to frequent words for better compression.
            by_frequency = np.argsort(-np.bincount(words.codes), kind="stable")
            row = {
                "ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "n_words": [len(words.codes)],
                "lengths": [_compress_uints(np.diff(words.bounds))],
                "hashes": [_compress_uints(words.hashes()[by_frequency])],
                "codes": [_compress_uints(np.argsort(by_frequency)[words.codes])],
            }
            yield pa.record_batch(row)

    blocks = docs.select(
        "text", F.col("doc_id").cast("long").alias("doc_id")
    ).mapInArrow(
        encode_blocks,
        "ids array<long>, n_words long, lengths binary, hashes binary, codes binary",
    )
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    return materialize(blocks_with_id, "blocks", F.sum("n_words"))


def estimate_shard_count(spark: SparkSession, keys: int) -> int:
    """Return a shard count at which each shard fits in a task, with at least one per shuffle partition."""
    return max(
        keys // KEYS_PER_SHARD + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def explode_keys(
    blocks: DataFrame,
    extract_keys: Callable[[DocumentBlock], np.ndarray],
    num_shards: int,
) -> DataFrame:
    """Return each block's distinct 64-bit `keys` and their `counts`, one row per hash range."""
    num_ranges = _ranges_per_level(num_shards)[0]

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                sorted_keys = np.sort(extract_keys(_decode_block(batch, k)))
                if len(sorted_keys):
                    run_starts = np.flatnonzero(mark_run_starts(sorted_keys))
                    counts = np.diff(run_starts, append=len(sorted_keys))
                    yield _partition_by_hash_range(
                        batch["block"][k], sorted_keys[run_starts], counts, num_ranges
                    )

    return blocks.mapInArrow(explode_batches, _KEYS_SCHEMA)


def union_query_and_corpus_keys(
    query_keys: DataFrame, corpus_keys: DataFrame
) -> DataFrame:
    """Union exploded keys so that `query_keys` are only looked up and `corpus_keys` only counted."""
    count_only_keys = corpus_keys.withColumn("block", -1 - F.col("block"))
    return query_keys.drop("counts").unionByName(
        count_only_keys, allowMissingColumns=True
    )


def join_totals(exploded_keys: DataFrame, num_shards: int) -> DataFrame:
    """Build each shard's count table and look up the `totals` for every block's keys."""
    return _joined(exploded_keys, _ranges_per_level(num_shards)).where("block >= 0")


def map_blocks(
    blocks: DataFrame,
    totals: Sequence[DataFrame],
    map_fn: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each block and its `TotalsLookup` from each join to build the output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    join_indices = range(len(totals))

    def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        lookups = [
            _build_totals_lookup(
                block_totals.filter(block_totals["join"].to_numpy() == k)
            )
            for k in join_indices
        ]
        return pa.table(map_fn(_decode_block(block, 0), *lookups), schema=arrow_schema)

    all_totals = union_all(totals[k].withColumn("join", F.lit(k)) for k in join_indices)
    return (
        blocks.groupBy("block")
        .cogroup(all_totals.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _ranges_per_level(num_shards: int) -> list[int]:
    """Return range counts growing geometrically to `num_shards` in the fewest levels `MAX_FAN_OUT` allows."""
    num_levels = next(n for n in count(1) if MAX_FAN_OUT**n >= num_shards)
    return [
        *(ceil(num_shards ** (level / num_levels)) for level in range(1, num_levels)),
        num_shards,
    ]


def _joined(exploded_keys: DataFrame, range_counts: list[int]) -> DataFrame:
    """Recursively compute the totals for rows partitioned into `range_counts[0]` hash ranges."""

    def join_shard(shard: pa.Table) -> pa.Table:
        table = _CountTable(shard)
        return table.answers(table.counts())

    def aggregate_bundle(bundle: pa.Table) -> pa.Table:
        table = _CountTable(bundle)
        return pa.table(
            _partition_by_hash_range(
                bundle["bundle"][0], table.keys(), table.counts(), range_counts[1]
            )
        )

    def distribute_totals(bundle: pa.Table, bundle_totals: pa.Table) -> pa.Table:
        return _CountTable(bundle).answers(_concat_totals_in_key_order(bundle_totals))

    if len(range_counts) == 1:
        return exploded_keys.groupBy("shard").applyInArrow(join_shard, _TOTALS_SCHEMA)
    bundles_per_range = ceil(range_counts[-1] / range_counts[0])
    bundle_id = F.col("shard") * bundles_per_range + F.pmod(
        F.xxhash64("block"), F.lit(bundles_per_range)
    )
    bundles = exploded_keys.withColumn("bundle", bundle_id).groupBy("bundle")
    totals, _ = materialize(
        _joined(bundles.applyInArrow(aggregate_bundle, _KEYS_SCHEMA), range_counts[1:]),
        "bundles",
    )
    return bundles.cogroup(totals.groupBy("block")).applyInArrow(
        distribute_totals, _TOTALS_SCHEMA
    )


class _CountTable:
    """The distinct keys in a group of exploded rows, in ascending order, with their summed counts."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        self._keys = [
            np.cumsum(_decompress_uints(deltas)) for deltas in rows["keys"].to_pylist()
        ]
        self._entries = _dense_rank(np.concatenate(self._keys))

    def keys(self) -> np.ndarray:
        distinct_keys = np.empty(self._entries.max() + 1, np.uint64)
        distinct_keys[self._entries] = np.concatenate(self._keys)
        return distinct_keys

    def counts(self) -> np.ndarray:
        counts = [
            np.zeros_like(row_keys) if packed is None else _decompress_uints(packed)
            for row_keys, packed in zip(self._keys, self._rows["counts"].to_pylist())
        ]
        return np.bincount(self._entries, np.concatenate(counts))

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Return the totals for each input row's keys, given the `totals` of the distinct keys."""
        end_offsets = np.cumsum([len(row_keys) for row_keys in self._keys])
        packed = list(
            map(_compress_uints, np.split(totals[self._entries], end_offsets[:-1]))
        )
        return self._rows.select(["block", "shard"]).append_column("totals", [packed])


def _partition_by_hash_range(
    block: pa.Scalar, keys: np.ndarray, counts: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Partition ascending, distinct `keys` and their `counts` into `num_ranges` equal hash ranges."""
    shard_ids = (keys // np.uint64((2**64 - 1) // num_ranges)).astype(np.int64)
    shard_starts = np.flatnonzero(mark_run_starts(shard_ids))
    deltas = (
        np.diff(shard_keys, prepend=np.uint64(0))
        for shard_keys in np.split(keys, shard_starts[1:])
    )
    rows = {
        "shard": shard_ids[shard_starts],
        "block": pa.repeat(block, len(shard_starts)),
        "keys": list(map(_compress_uints, deltas)),
        "counts": list(map(_compress_uints, np.split(counts, shard_starts[1:]))),
    }
    return pa.record_batch(rows)


def _build_totals_lookup(block_totals: pa.Table) -> TotalsLookup:
    totals = _concat_totals_in_key_order(block_totals).view(np.int64)
    return lambda keys: totals[_dense_rank(keys)]


def _concat_totals_in_key_order(block_totals: pa.Table) -> np.ndarray:
    shard_totals = map(
        _decompress_uints, block_totals.sort_by("shard")["totals"].to_pylist()
    )
    return np.concatenate([np.zeros(0, np.uint64), *shard_totals])


def _decode_block(blocks: pa.RecordBatch | pa.Table, k: int) -> DocumentBlock:
    lengths, hashes, codes = (
        _decompress_uints(blocks[name][k].as_py())
        for name in ("lengths", "hashes", "codes")
    )
    bounds = np.concatenate([[0], np.cumsum(lengths.astype(np.int64))])
    return DocumentBlock(
        blocks["ids"][k].values, hashes[codes.astype(np.int64)], bounds
    )


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, ranked in ascending order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(mark_run_starts(keys[order])) - 1
    return ranks


def _compress_uints(numbers: np.ndarray) -> bytes:
    """Compress unsigned integers with zstd after a byte shuffle that groups bytes by significance."""
    return zstandard.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_uints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<u8").ravel()
