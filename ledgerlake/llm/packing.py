"""Pack examples into training sequences under multiple capacity constraints.

Each sequence has a limit on tokens, on segments (for the attention mask), and on tokens that
contribute to the loss (to bound logit memory and balance steps). This is vector bin packing, solved
with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011): fill
one sequence at a time, always picking the piece whose demands best match the remaining capacity.

Pieces are hash-partitioned into pools of a few thousand, which are packed independently. Heavily
duplicated rows are salted across many pools to avoid skew.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.llm.frames import materialize, left_join_results
from ledgerlake.llm.tokenizing import ID_BYTES

PIECES_PER_POOL = 4096
COPIES_PER_CHUNK = 64


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    keys: tuple[str, ...] = ("doc_id",),
    limits: SequenceLimits = SequenceLimits(),
    keep_ids: bool = True,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Split examples (`keys`, `ids`, optional `loss_mask`) into pieces and pack them in sequences.

    Returns one row per piece: the `keys`, its `start` in the example, `length`, `ids_crc32`,
    `example_tokens`, `loss_tokens`, `sequence_id` and contiguous `offset` in that sequence, plus
    its slice of `ids` and `loss_mask` if `keep_ids` is set. Without a mask, every token contributes
    to the loss.

    An example is split only if it cannot fit in one sequence. Null or empty ids produce no pieces.
    Duplicate rows are each packed, null keys are treated like any other, and extra columns are
    ignored. Ties are broken by key, so the result is independent of input order and partitioning,
    unless a row has more than `COPIES_PER_CHUNK` copies.
    """
    pieces = _split_examples(examples, keys, limits)
    pieces = pieces if keep_ids else pieces.drop("ids", "loss_mask")
    piece_keys = [*keys, "start", "ids_crc32"]

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in piece_keys])
        lengths = pool["length"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        bins, offsets = place_by_dot_product(demands, np.array(astuple(limits)))
        base_id = pool["sequence_id"][0].as_py() << 32
        packed = pool.drop_columns("sequence_id").append_column(
            "sequence_id", [base_id + bins]
        )
        return packed.append_column("offset", [offsets])

    pooled = _assign_pools(pieces, piece_keys, pieces_per_pool)
    schema = StructType(
        [*pooled.schema, StructField("offset", LongType())]
    ).toNullable()
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(
    pieces: DataFrame, tokens: int = SequenceLimits.tokens, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into `sequence_id`, `segment_lengths`, `ids` and any `loss_mask`.

    A sequence is padded to `tokens` ids unless its length is a power of two. Padding is masked out
    of the loss.
    """
    pad_values = {"ids": pad_id.to_bytes(ID_BYTES, "little"), "loss_mask": b"\x00"}
    pad_values = {
        name: value for name, value in pad_values.items() if name in pieces.columns
    }
    used_tokens = F.col("used")
    pad_length = (
        F.when(F.bit_count(used_tokens) == 1, 0)
        .otherwise(tokens - used_tokens)
        .cast("int")
    )

    def concat_and_pad(name: str) -> Column:
        content = F.aggregate(
            F.col("parts")[name], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.concat(
            content, F.unhex(F.repeat(F.lit(pad_values[name].hex()), pad_length))
        ).alias(name)

    parts = F.sort_array(F.collect_list(F.struct("offset", "length", *pad_values)))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.col("parts.length").alias("segment_lengths"),
            *map(concat_and_pad, pad_values),
        )
    )


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each item's bin and its offset within that bin along the first dimension.

    `demands` has a row per dimension and a column per item, and every item must fit an empty bin.
    Dimensions are normalized by capacity and weighted by mean demand, so the most constrained
    dimension has the highest weight.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("an item exceeds the capacity")
    normalized = demands / capacity[:, None]
    weighted = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    bins = np.full(demands.shape[1], -1, np.int64)
    offsets = np.zeros_like(bins)
    bin_id = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity.copy()
        while len(candidates):
            best = candidates[np.argmax(remaining @ weighted.take(candidates, axis=1))]
            bins[best], offsets[best] = bin_id, capacity[0] - remaining[0]
            remaining -= demands[:, best]
            fits = (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            candidates = candidates[fits & (candidates != best)]
        bin_id += 1
    return bins, offsets


def _assign_pools(
    pieces: DataFrame, piece_keys: list[str], pieces_per_pool: int
) -> DataFrame:
    """Hash pieces into pools, salting skewed keys, and store the pool id in `sequence_id`."""
    indexed, n_pieces = materialize(
        pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces"
    )
    key_hash = F.xxhash64(*piece_keys)
    n_salts = F.ceil(F.count("*") / COPIES_PER_CHUNK).alias("_lots")
    skewed_keys = (
        indexed.groupBy(key_hash.alias("key")).agg(n_salts).filter("_lots > 1")
    )
    skewed_keys, n_skewed_keys = materialize(skewed_keys, "crowds")
    if n_skewed_keys:
        indexed = left_join_results(indexed, key_hash, skewed_keys)
        key_hash = F.xxhash64(*piece_keys, F.pmod(F.xxhash64("_row"), "_lots"))
    pool_id = F.pmod(key_hash, F.lit(n_pieces // pieces_per_pool + 1))
    return indexed.withColumn("sequence_id", pool_id).drop("_row", "_lots")


def _split_examples(
    examples: DataFrame, keys: tuple[str, ...], limits: SequenceLimits
) -> DataFrame:
    has_mask = "loss_mask" in examples.columns
    ids = F.col("ids")
    n_tokens = (F.length(ids) / ID_BYTES).cast("long")
    mask = F.coalesce(
        "loss_mask", F.repeat(F.lit("\x01"), n_tokens.cast("int")).cast("binary")
    )

    def count_loss_tokens(loss_mask: Column, length: Column) -> Column:
        n_unmasked = F.octet_length(
            F.replace(loss_mask.cast("string"), F.lit("\x00"))
        ).cast("long")
        return n_unmasked if has_mask else length

    fits_loss_limit = count_loss_tokens(mask, n_tokens) <= limits.loss_tokens
    max_length = F.when(fits_loss_limit, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )

    def build_piece(start: Column, end: Column) -> Column:
        length = F.coalesce(end, n_tokens) - start
        piece_ids = ids.substr(ID_BYTES * start + 1, ID_BYTES * length)
        piece_mask = mask.substr(start + 1, length)
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.crc32(piece_ids).alias("ids_crc32"),
            n_tokens.alias("example_tokens"),
            count_loss_tokens(piece_mask, length).alias("loss_tokens"),
            piece_ids.alias("ids"),
            *([piece_mask.alias("loss_mask")] if has_mask else []),
        )

    starts = F.sequence(F.lit(0).cast("long"), n_tokens - 1, max_length.cast("long"))
    pieces = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), build_piece)
    return examples.select(*keys, F.inline(F.when(n_tokens > 0, pieces)))
