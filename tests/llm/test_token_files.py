from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.queries import token_files
from stallbook.llm.tables import BYTE_TOKENIZER, resolve_tokenizer_file
from stallbook.llm.token_files import TextEncoder, TokenDataset, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support.builders import make_df
from tests.support.compare import assert_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "\u2003",
    "\u3000",
    "a",
    "é",
    "1",
    "'s",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(resolve_tokenizer_file(BYTE_TOKENIZER)).read_text("utf-8"))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.by_word
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        reference_token_ids(encoder.tokenizer, t) for t in texts
    ]


def test_shards_store_raw_token_ids_in_order_and_index_locates_each_document(
    spark, tmp_path, encoder
):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        -(2**63): "least",
        2**63 - 1: "greatest",
        50: prose(0, 600_000),
        51: "first",
    }
    texts |= {7 * seed: prose(seed, 20) for seed in range(100, 400)}
    rows = [*texts.items(), (51, "first"), (51, "second"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows), "start", "shard")
    write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_file(BYTE_TOKENIZER), 2, shards=5
    )
    expected = {
        key: [*reference_token_ids(encoder.tokenizer, texts[key]), 2]
        for key in sorted(texts)
    }
    sorted_rows = [*sorted(rows[:-1]), rows[-1]]
    token_ids = [
        [*reference_token_ids(encoder.tokenizer, text), 2] for _, text in sorted_rows
    ]

    shards = [
        np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("tokens-*.bin"))
    ]
    assert len(shards) == 5 and np.array_equal(
        np.concatenate(shards), np.concatenate(token_ids)
    )
    dataset = TokenDataset.open(str(tmp_path))
    assert {key: dataset[key].tolist() for key in texts} == expected
    for missing_key in range(3000, 3200):
        with pytest.raises(KeyError):
            dataset[missing_key]
    offsets = {
        key: offset
        for (key, _), offset in zip(
            sorted_rows, accumulate(map(len, token_ids), initial=0)
        )
    }
    expected_rows = [
        (
            key,
            offsets[key],
            len(expected[key]),
            np.array(expected[key], "<u4").tobytes(),
        )
        for key in (0, 50, 707)
    ]
    assert_rows(
        dataset.read(spark, documents(spark, dict.fromkeys([0, 50, 707, 708, None]))),
        expected_rows,
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(tmp_path), resolve_tokenizer_file(BYTE_TOKENIZER), 2
        )


def test_rows_with_duplicate_or_null_ids_are_stored_and_retrievable(
    spark, tmp_path, encoder
):
    texts = {
        (0, 0): "a",
        (0, 1): "a",
        (0, 2): "b c",
        (1, 0): "d",
        (None, 0): None,
        (None, 1): "e f g",
    }
    docs_df = documents(spark, [(doc_id, text) for (doc_id, _), text in texts.items()])
    dataset = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_file(BYTE_TOKENIZER), 2, shards=4
    )
    token_ids = [
        [*reference_token_ids(encoder.tokenizer, text), 2] for text in texts.values()
    ]
    assert [dataset[key].tolist() for key in texts] == token_ids
    for missing_key in [(0, 3), (0, -1), (1, 1), (None, 2)]:
        with pytest.raises(KeyError):
            dataset[missing_key]
    entries = zip(texts, accumulate(map(len, token_ids), initial=0), token_ids)
    expected = [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in entries
    ]
    assert_rows(dataset.read(spark), expected)
    assert_rows(dataset.read(spark, make_df(spark, "doc_id int", [(0,)])), expected[:3])
    assert_rows(
        dataset.read(
            spark, make_df(spark, "doc_id int, occurrence int", [(0, 2), (None, 1)])
        ),
        expected[2::3],
    )


def test_supports_word_bpe_tokenizer_and_token_ids_above_uint16(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_file("word_bpe_49k.json")
    dataset = write_token_files(
        documents(spark, {1: "Two  Words"}), str(tmp_path), tokenizer_path, 70_000
    )
    assert dataset[1].tolist() == [
        *reference_token_ids(Tokenizer.from_file(tokenizer_path), "Two  Words"),
        70_000,
    ]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    dataset = write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_file(BYTE_TOKENIZER), 2
    )
    assert dataset.read(spark).collect() == []


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir, encoder):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array(
            [*reference_token_ids(encoder.tokenizer, doc["text"]), 2], "<u4"
        )
        expected.append((doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows(token_files(spark, sample_dir), expected)
