"""Vectorised hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.batches import lengths_to_offsets

_SPACE, _LETTER, _MARK = 0, 1, 2
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte range by summing the position-salted hashes of its 8-byte chunks."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    chunk_counts = (stops - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)[:-1]
    range_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = np.arange(len(range_ids)) - chunk_offsets[range_ids]
    byte_offsets = starts[range_ids] + 8 * chunk_indices
    excess_bits = 8 * np.maximum(byte_offsets + 8 - stops[range_ids], 0)
    chunks = uint64_view[byte_offsets] << excess_bits.view(np.uint64)
    salt = (64 * chunk_indices + excess_bits + 1).view(np.uint64) * _GOLDEN_RATIO
    return np.add.reduceat(splitmix64_finalize(chunks + salt), chunk_offsets)


def hash_words(
    texts: pa.Array, split_marks: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased words in order, and the word count of each text.

    Words are split on ASCII whitespace. With `split_marks`, each run of ASCII punctuation is a separate word.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *lowercased, b""])
    class_lookup = np.full(256, _LETTER, np.uint8)
    class_lookup[list(string.punctuation.encode())] = _MARK if split_marks else _LETTER
    class_lookup[list(string.whitespace.encode())] = _SPACE

    byte_classes = np.frombuffer(data.translate(class_lookup.tobytes()), np.uint8)
    boundaries = 1 + np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    start_indices = np.flatnonzero(byte_classes[boundaries] != _SPACE)
    starts = boundaries[start_indices]
    stops = boundaries[start_indices + 1]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in lowercased])
    return _hash_ranges(data, starts, stops), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the hashes of each text's `width`-word shingles, in order.

    A text with at least one word but fewer than `width` yields a single shingle.
    """
    word_hashes, word_counts = hash_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(word_hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[
        np.arange(len(word_hashes))
        + width * np.repeat(np.arange(len(word_counts)), word_counts)
    ] = word_hashes
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = shingles * _GOLDEN_RATIO + padded[offset : offset - width]
    shingles = splitmix64_finalize(shingles)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        shingles[start : start + count]
        for start, count in zip(lengths_to_offsets(word_counts + width), shingle_counts)
    ]
