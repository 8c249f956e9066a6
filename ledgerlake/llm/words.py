"""Vectorized word splitting for batches of texts, and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translation tables, applied before splitting on ASCII whitespace.
IDENTITY_TRANSLATION = bytes(range(256))
LOWERCASE_TRANSLATION = IDENTITY_TRANSLATION.lower()
# Lowercases and replaces non-alphanumeric ASCII characters with spaces.
ALPHANUMERIC_TRANSLATION = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in LOWERCASE_TRANSLATION
)

# Multipliers from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text k is the `vocabulary` entries at `codes[bounds[k]:bounds[k + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def strings(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array, translation: bytes) -> TokenizedTexts:
    """Apply `translation` to each text and split on ASCII whitespace. Null texts yield no words."""
    token_lists = pc.ascii_split_whitespace(_translate_bytes(texts, translation))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = word_offsets[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return mix64(prefix_hashes * _GOLDEN_RATIO_64 + word_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def _translate_bytes(texts: pa.Array, translation: bytes) -> pa.Array:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    translated = data[offsets[0] : offsets[-1]].to_pybytes().translate(translation)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(translated)
    )
