from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa

from stallbook.llm.substring_dedup import (
    GEAR,
    ContentDefinedChunks,
    drop_repeated_passages,
    gear_hashes,
    find_shared_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)


def digests(*texts: str) -> list[list[int]]:
    chunks = ContentDefinedChunks(pa.array(texts), 18)
    return [part.tolist() for part in np.split(chunks.digests, chunks.bounds[1:-1])]


def remove_text_spans(text: str, spans: list) -> str:
    for start, stop in reversed(spans):
        text = text[:start] + text[stop:]
    return text


def test_vectorized_gear_hashes_match_sequential_rolling_hash():
    content = np.frombuffer(prose(0, 200).encode(), np.uint8)
    expected = accumulate(
        GEAR[content].tolist(), lambda state, gear: (2 * state + gear) % 2**16
    )
    assert gear_hashes(content).tolist() == list(expected)


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    before, after = digests(text, f"{text[:5000]}inserted{text[5000:]}")
    assert 250 < len(before) < 400 and len(set(before) - set(after)) <= 3


def test_chunks_periodic_text():
    short_digests, long_digests = digests(
        "again and " * 60, "Start: " + "again and " * 99
    )
    assert len(short_digests) > 5 and set(short_digests[1:-1]) <= set(long_digests)


def test_chunking_is_independent_of_other_texts_in_batch():
    texts = [prose(seed, seed) for seed in range(200)]
    assert digests(*texts) == [digests(text)[0] for text in texts]


def test_removes_duplicate_passages_and_preserves_clean_documents(spark):
    texts, phrase = {}, prose(-1, 12)
    for doc_id in range(900):
        shared_text = prose(10_000 + doc_id % 200, 60) if doc_id < 600 else phrase
        texts[doc_id] = (
            f"{prose(2000 + doc_id, 40 + doc_id % 7)} {shared_text} {prose(4000 + doc_id, 40)}"
        )
    result_rows = drop_repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id for row in result_rows if row.repeated} == set(range(600))
    assert {row.doc_id for row in result_rows if row.removed} == set(range(200, 600))
    assert all(
        row.text == remove_text_spans(texts[row.doc_id], row.removed)
        for row in result_rows
    )
    words_removed = [
        len(texts[row.doc_id].split()) - len(row.text.split())
        for row in result_rows
        if row.removed
    ]
    assert np.mean(words_removed) > 45 and max(words_removed) <= 62


def test_fully_removes_50_word_repeats_of_any_char_length_and_keeps_49_word_repeats(
    spark,
):
    passages = [" ".join(Random(seed).choices("abcdéfgh", k=50)) for seed in range(40)]
    passages += [" ".join(["ka"] * 52), Random(0).randbytes(99).hex()]
    passages += [prose(seed, 49 + seed % 3) for seed in range(90)]
    texts, expected = {}, {}
    for doc_id in range(2 * len(passages)):
        prefix = f"{prose(1000 + doc_id, doc_id % 23)} <{doc_id} "
        passage = passages[doc_id // 2]
        texts[doc_id] = (
            f"{prefix}{passage} {doc_id}> {prose(2000 + doc_id, doc_id % 17)}"
        )
        spans = (
            [] if len(passage.split()) == 49 else [(len(prefix), len(prefix + passage))]
        )
        expected[doc_id] = (
            spans,
            remove_text_spans(texts[doc_id], spans) if doc_id % 2 else texts[doc_id],
        )
    result_rows = drop_repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id: (row.repeated, row.text) for row in result_rows} == expected


def test_texts_with_duplicate_ids_are_not_aggregated_into_one_row(spark):
    texts = [prose(seed, 100) for seed in range(200)]
    docs_df = documents(spark, [*enumerate(texts), *((999, text) for text in texts)])
    chunk_rows = find_shared_chunks(docs_df, 18).filter("doc.doc_id = 999").collect()
    assert sorted(sorted(row.borrowed) for row in chunk_rows) == sorted(
        sorted(set(hashes)) for hashes in digests(*texts)
    )
    result_rows = drop_repeated_passages(docs_df).select("doc_id", "text").collect()
    assert sorted(map(tuple, result_rows)) == [
        *enumerate(texts),
        *[(999, "")] * len(texts),
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    cjk_text = "".join(map(chr, Random(0).choices(range(0x4E00, 0x5E00), k=400)))
    repeated_text = prose(2, 100)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text),
        (None, long_text),
        (22, cjk_text),
        (23, f"新{cjk_text}"),
    ]
    rows += [(24, f"{repeated_text} {repeated_text}")] * 2
    result_rows = drop_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "removed")
    ).collect()
    assert len(result_rows) == len(rows)
    assert_columns_preserved(result_rows)
    assert all(
        row.text == remove_text_spans(dict(rows)[row.doc_id] or "", row.removed)
        for row in result_rows
    )
    remaining_chars = {row.doc_id: len(row.text) for row in result_rows if row.removed}
    assert (
        remaining_chars.keys() == {21, 23}
        and remaining_chars[21] == 0
        and remaining_chars[23] < 40
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
