"""Turning texts into token ids with a ready-made tokenizer of the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.batches import lengths_to_offsets, chunk_ranges

MAX_CACHED_WORDS = 300_000

# The library keeps about a hundred bytes per token until a call's results are dropped.
_CHARACTERS_PER_CALL = 2**16
# A common split pattern, none of whose matches holds white space or looks beyond it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Small Latin letters, which no split pattern parts.
_PLAIN_WORD_PATTERN = re.compile(" [a-zß-öø-ÿ]{1,50}")
_WORDS_PER_TEXT = 200
# An added token of this form is neither cut nor brought about by `_cut_into_words`.
_UNAFFECTED_TOKEN_PATTERN = re.compile(r"[^A-Za-z\s,.][^\s,.]*")

# The tokenizer steps that drop white space and part letters from marks, and all that treat a word the same whatever
# surrounds it.
_DROPPING_STEPS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_STEPS = (
    *_DROPPING_STEPS,
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

# The ids of words met so far, and for each id whether its token ends a word.
WordCache = tuple[dict[str, bytes], np.ndarray]


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer's settings prove that a text's ids are those of its words in turn, in either case."""
    settings = json.loads(tokenizer.to_str())

    def steps(section: str, members: str) -> list[dict]:
        return (
            settings[section].get(members, [settings[section]])
            if settings[section]
            else []
        )

    def among(step: dict, known: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in kind.items())
            for kind in known
        )

    normalising = steps("normalizer", "normalizers")
    splitting = steps("pre_tokenizer", "pretokenizers")
    return (
        bool(splitting)
        and among(splitting[0], _DROPPING_STEPS)
        and {"type": "Lowercase"} in normalising
        and all(among(step, _WORD_STEPS) for step in normalising + splitting)
        and all(
            _UNAFFECTED_TOKEN_PATTERN.fullmatch(token["content"])
            for token in settings["added_tokens"]
        )
        and not settings["model"].get("dropout")
    )


def create_word_cache(tokenizer: Tokenizer) -> WordCache | None:
    """An empty memory for `encode_texts`, or None for a tokenizer that must see whole texts."""
    if not encodes_words_independently(tokenizer):
        return None
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [
            number
            for token, number in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return {}, ends_word


def load_encoder(definition: bytes) -> tuple[Tokenizer, WordCache | None]:
    """The tokenizer that a file's content defines, set never to cut or pad a text, and an empty memory for it."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, create_word_cache(tokenizer)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts in pieces, and the first piece of each. "Word", "word," and "word." give the same piece.

    Cuts fall before ASCII white space, and between a small ASCII letter and a comma or full stop. A capital after white
    space is lowered, unless what follows might be an accent that combines with only one of the two cases.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(bytearray(b" ").join([b"", *encoded, b""]), np.uint8)
    cuts = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    capitals = 1 + np.flatnonzero(
        cuts[:-2] & (data[1:-1] - ord("A") < 26) & (data[2:] < 0x80)
    )
    data[capitals] += ord("a") - ord("A")
    data[data == ord("\n")] = ord(" ")
    cuts[1:] |= (data[:-1] - ord("a") < 26) & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    offsets = np.flatnonzero(cuts)
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(
        offsets, lengths_to_offsets([len(text) + 1 for text in encoded])
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    # A task owns one core, so threads of the library's own would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        array("I", encoding.ids).tobytes()
        for start, stop in chunk_ranges(
            np.fromiter(map(len, texts), np.int64), _CHARACTERS_PER_CALL
        )
        for encoding in tokenizer.encode_batch_fast(
            texts[start:stop], add_special_tokens=False
        )
    ]


def _encode_words(
    tokenizer: Tokenizer, words: list[str], ends_word: np.ndarray
) -> list[bytes]:
    """`_encode_each`, but plain words share a text if the ids show where each ends. That spares a cost per text."""
    plain, ids_of = (
        list(filter(_PLAIN_WORD_PATTERN.fullmatch, words)) if ends_word.any() else []
    ), {}
    texts = [
        "".join(plain[start : start + _WORDS_PER_TEXT])
        for start in range(0, len(plain), _WORDS_PER_TEXT)
    ]
    ids = b"".join(_encode_each(tokenizer, texts))
    ends = 4 * (np.flatnonzero(ends_word[np.frombuffer(ids, np.uint32)]) + 1)
    if len(ends) == len(plain):
        ids_of = {
            word: ids[start:stop]
            for word, (start, stop) in zip(plain, pairwise([0, *ends.tolist()]))
        }
    others = [word for word in words if word not in ids_of]
    ids_of.update(zip(others, _encode_each(tokenizer, others)))
    return [ids_of[word] for word in words]


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array, memory: WordCache | None = None
) -> list[np.ndarray]:
    """The ids of each whole text, without special tokens.

    Pass the same `word_memory` to every call. The library then sees a frequent word
    once instead of at every occurrence, which gives the same ids several times faster.
    """
    if memory is None:
        return [
            np.frombuffer(ids, np.uint32)
            for ids in _encode_each(tokenizer, texts.to_pylist())
        ]
    pieces, first_pieces = _split_into_words(texts)
    coded = pieces.dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False)

    remembered, ends_word = memory
    known = pa.array(list(map(remembered.get, words)), pa.binary())
    new_words = words[known.is_null().to_numpy(zero_copy_only=False)].tolist()
    new_ids = _encode_words(tokenizer, new_words, ends_word)
    remembered.update(
        islice(zip(new_words, new_ids), MAX_CACHED_WORDS - len(remembered))
    )

    per_word = pc.replace_with_mask(
        known, known.is_null(), pa.array(new_ids, pa.binary())
    ).take(coded.indices)
    per_text = pa.ListArray.from_arrays(first_pieces.astype(np.int32), per_word)
    return [
        np.frombuffer(ids, np.uint32)
        for ids in pc.binary_join(per_text, b"").to_pylist()
    ]
