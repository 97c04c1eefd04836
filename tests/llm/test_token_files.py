from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.batches import lengths_to_offsets
from orderloom.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from orderloom.llm.token_files import (
    TokenFile,
    publish_file,
    read_manifest,
    read_token_files,
    write_token_files,
)
from orderloom.llm.tokenizing import (
    encode_texts,
    encodes_words_independently,
    create_word_cache,
)
from tests.llm.corpus import run_corpus_sql, prose, table, with_conflicting_columns
from tests.support import assert_same_rows

BY_WORD, BY_BYTE = (
    os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json")
    for n in ("word_bpe_49k", "byte_bpe_50k")
)
WORD_TOKENIZER = Tokenizer.from_file(BY_WORD)
_, WORD_ENDS = create_word_cache(WORD_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\xa0'sSΣİe\u03011.,!",
    "J\u030c",
    "It's,",
    "a.'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_encode(docs: list[tuple], tokenizer: Tokenizer) -> list[tuple]:
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    ids_per_doc = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(docs, offsets, ids_per_doc)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(seed, count, typical_bit_width, percentile):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        np.where(rng.random(count) < 0.07, 2**32, 2**typical_bit_width)
    )
    payload, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(payload, lengths_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_outlier_is_patched_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 8
    values[5] = 1_000_000 + (300 << 3) + 5
    payload, _ = encode_blocks(values)
    bit_planes = b"\xaa" * 16 + b"\xcc" * 16 + b"\xf0" * 16
    assert payload == (1_000_000).to_bytes(4, "little") + bytes(
        [3, 1, 2]
    ) + bit_planes + bytes([5, 44, 1])
    assert len(encode_blocks(values, percentile=100)[0]) == 7 + 12 * 16


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()), min_size=1))
@example(
    [
        [first, second, " "]
        for first in EDGE_CASE_FRAGMENTS
        for second in EDGE_CASE_FRAGMENTS
    ]
)
def test_word_cache_preserves_token_ids(fragment_lists):
    texts = pa.array(["".join(fragments) for fragments in fragment_lists])
    cache = ({}, WORD_ENDS)
    uncached_ids = [ids.tolist() for ids in encode_texts(WORD_TOKENIZER, texts)]
    for _ in range(2):
        assert [
            ids.tolist() for ids in encode_texts(WORD_TOKENIZER, texts, cache)
        ] == uncached_ids


def test_word_cache_requires_tokenizer_that_drops_whitespace():
    assert encodes_words_independently(
        WORD_TOKENIZER
    ) and not encodes_words_independently(Tokenizer.from_file(BY_BYTE))


@pytest.mark.parametrize("tokenizer", [BY_WORD, BY_BYTE])
def test_edge_case_rows_round_trip(spark, tmp_path, tokenizer):
    docs = [
        (-5, "Ünï 😀"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (2**62, prose(0, 60_000)),
        (None, "last"),
    ]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        with_conflicting_columns(table(spark, docs[::-1])),
        output_dir,
        tokenizer,
        end_id=2,
    )
    assert_same_rows(
        read_token_files(spark, output_dir),
        reference_encode(docs, Tokenizer.from_file(tokenizer)),
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, docs), output_dir, tokenizer, end_id=2)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), BY_WORD, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0 and not list(
        tmp_path.glob("*.pfor")
    )


def test_files_roll_over_and_support_random_access(spark, tmp_path):
    text = "alpha beta gamma " * 20_000
    docs = spark.range(30).selectExpr(
        "7L AS doc_id", "repeat('alpha beta gamma ', 20000) AS text"
    )
    write_token_files(docs, str(tmp_path), BY_WORD, end_id=2, tokens_per_file=1_000_000)
    token_stream = [*WORD_TOKENIZER.encode(text).ids, 2] * 30
    manifest = read_manifest(spark, str(tmp_path)).orderBy("file").collect()
    assert len(manifest) > 1 and sum(entry["tokens"] for entry in manifest) == len(
        token_stream
    )
    for entry in manifest:
        with pa.OSFile(str(tmp_path / entry["file"])) as source:
            token_file, expected_tokens = (
                TokenFile(source),
                token_stream[entry["start"] :],
            )
            for start, stop in [
                (0, entry["tokens"]),
                (127, 129),
                (60_000, 60_001),
                (9, 9),
            ]:
                assert (
                    token_file.read(start, stop).tolist() == expected_tokens[start:stop]
                )


def test_rejects_file_without_footer():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_query_matches_reference_encoding(spark, sample_dir):
    docs = run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_encode(docs, WORD_TOKENIZER)
    ]
    assert_same_rows(queries.document_tokens(spark, sample_dir), expected)


def test_publish_is_idempotent_when_move_cannot_overwrite(tmp_path):
    class NoOverwriteFileSystem(LocalFileSystem):
        def move(self, source: str, target: str) -> None:
            if self.get_file_info(target).is_file:
                raise OSError("the target exists")
            super().move(source, target)

    def write_and_publish(attempt_number: int, content: bytes) -> None:
        staging_path = tmp_path / f".attempt-{attempt_number}"
        staging_path.write_bytes(content)
        publish_file(
            NoOverwriteFileSystem(), str(staging_path), str(tmp_path / "tokens")
        )

    write_and_publish(0, b"same")
    write_and_publish(1, b"same")
    with pytest.raises(OSError, match="the target exists"):
        write_and_publish(2, b"something else")
    assert (tmp_path / "tokens").read_bytes() == b"same"
