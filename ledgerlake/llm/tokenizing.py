"""Tokenize documents and conversations into examples for sequence packing.

An example stores its token `ids` as unsigned little-endian 32-bit integers. Examples that are only
partly trained on also have a `loss_mask`: one byte per token, 1 if it contributes to the loss.
"""

import os
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.frames import with_computed_columns
from ledgerlake.llm.words import IDENTITY_TRANSLATION, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID_BYTES = 4

_WORD_CACHE_SIZE = 600_000
_LATIN_WORD = re.compile('([A-Za-zÀ-ÖØ-öø-ÿ]+)([!"#$%&)*,.:;?]*)')
_PROBE_TEXT = "The Café's  menu,\nnaïve ÉTÉ!! costs (about) 12.50; straße?\tx-ray 東京"


def tokenize(
    docs: DataFrame, tokenizer_file: str | None = None, end_id: int = END_ID
) -> DataFrame:
    """Add the token `ids` of each full `text`, followed by `end_id`; null or empty text yields only `end_id`.

    `tokenizer_file` uses the `tokenizers` package format and is read only on the driver. It
    defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    end_bytes = _serialize_ids([end_id])

    def make_encode_fn() -> Callable[[pa.Array], Sequence]:
        encoder = _CachingEncoder(Tokenizer.from_str(tokenizer_json))
        return lambda texts: [
            pc.binary_join_element_wise(encoder.encode(texts), end_bytes, b"")
        ]

    return with_computed_columns(docs, ["text"], "ids binary", make_encode_fn)


def tokenize_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    trained_role: str = "assistant",
    turns_per_example: int = 256,
) -> DataFrame:
    """Build examples (`conv_id`, `part`, `ids`, `loss_mask`) from rows (`conv_id`, `turn`, `role`, `text`).

    Turns are ordered by turn number, role and ids, and each ends with `end_id`. Only `trained_role`
    turns contribute to the loss. A new `part` starts every `turns_per_example` turn numbers, so a
    very long conversation is never collected into a single group. Rows are deduplicated, a null
    turn number is treated as 0, and rows with a null `conv_id` form one conversation.
    """
    columns = ["conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text"]
    tokenized = tokenize(turns.select(*columns), tokenizer_file, end_id)
    mask_byte = F.when(F.col("role") == trained_role, "\x01").otherwise("\x00")
    loss_mask = F.repeat(mask_byte, (F.length("ids") / ID_BYTES).cast("int")).cast(
        "binary"
    )
    turn = F.struct(
        "turn", "role", F.hex("ids").alias("ids"), F.hex(loss_mask).alias("loss_mask")
    )

    def concat_turns(field: str) -> Column:
        return F.unhex(F.array_join(F.col("turns")[field], "")).alias(field)

    return (
        tokenized.groupBy(
            "conv_id", F.floor(F.col("turn") / turns_per_example).alias("part")
        )
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
        .select("conv_id", "part", concat_turns("ids"), concat_turns("loss_mask"))
    )


class _CachingEncoder(dict):
    """Encodes texts word by word when the tokenizer supports it, caching each word's token ids.

    A vocabulary with end-of-word suffixes encodes a word the same way in any context, and most
    words in a corpus are repeats. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._by_word = False
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer:
            letters = filter(_LATIN_WORD.fullmatch, map(chr, range(256)))
            self._spelling = {ord(letter): self._spelled(letter) for letter in letters}
            self._by_word = b"".join(
                self[word] for word in _PROBE_TEXT.split()
            ) == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(
                [self._whole(text or "") for text in texts.to_pylist()], pa.binary()
            )
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        words = split_words(texts, IDENTITY_TRANSLATION)
        ids = pa.array(list(map(self.__getitem__, words.strings())), pa.binary())
        ids_by_text = pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), ids.take(words.codes)
        )
        return pc.binary_join(ids_by_text, b"")

    def __missing__(self, word: str) -> bytes:
        """Encode and cache a word. Latin words go directly to BPE, with punctuation encoded separately."""
        latin_match = _LATIN_WORD.fullmatch(word)
        if not latin_match:
            ids = self._whole(word)
        elif latin_match[2]:
            ids = self[latin_match[1]] + self[latin_match[2]]
        else:
            ids = _serialize_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        self[word] = ids
        return ids

    def _spelled(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _whole(self, text: str) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
