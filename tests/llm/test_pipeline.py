from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stallbook.folders import Folder
from stallbook.llm.execution import ship_package
from stallbook.llm.tables import PIECE_MODEL, resolve_tokenizer_file
from stallbook.runtime import shared_folder, materialize_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.builders import arrow_table, make_df
from tests.support.compare import assert_rows

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BANNER = prose(-1, 9)
ITEM = prose(9000, 40)
ORIGINAL = prose(9001, 3000)
CLEAN_TEXTS = {doc_id: prose(doc_id, 60 + 3 * doc_id) for doc_id in range(2, 300)}
DIRTY_TEXTS = {
    **{doc_id: junk(doc_id, 50 + doc_id % 200) for doc_id in range(300, 400)},
    **{doc_id: f"{BANNER}\n{prose(doc_id, 100)}" for doc_id in (400, 401, 402)},
    410: ORIGINAL,
    411: f"{ORIGINAL} more",
    420: f"{prose(420, 80)} {ITEM} {prose(421, 80)}",
}
parametrize_stages = pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)


def document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": arrow_table(
            DOCUMENTS, document_rows((CLEAN_TEXTS | DIRTY_TEXTS).items())
        ),
        "labels": arrow_table(
            "doc_id bigint, quality int",
            [(doc_id, int(doc_id < 300)) for doc_id in range(380)],
        ),
        "benchmark": arrow_table("item_id bigint, text string", [(1, ITEM)]),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def whole_run(spark, corpus_dir):
    """Run the full pipeline and return its output and the names of the entries it added to the shared folder."""
    ship_package(spark)
    shared_dir = Folder(spark, shared_folder(spark))
    existing_entries = set(shared_dir.names())
    return (
        corpus_pipeline.run(spark, corpus_dir),
        set(shared_dir.names()) - existing_entries,
    )


def test_pipeline_applies_all_stages_and_preserves_clean_documents(whole_run):
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_file(PIECE_MODEL))
    expected = CLEAN_TEXTS | {
        400: prose(400, 100),
        401: prose(401, 100),
        402: DIRTY_TEXTS[402],
        410: ORIGINAL,
    }
    assert {
        row.doc_id: tokenizer.decode(row.ids) for row in whole_run[0].collect()
    } == expected


def test_pipeline_leaves_only_final_output_in_shared_folder(whole_run):
    encoded_df, new_entries = whole_run
    assert new_entries == {path.split("/")[-2] for path in encoded_df.inputFiles()}


def test_quality_filter_trains_on_all_labels_of_large_corpus_regardless_of_ids(
    spark, tmp_path
):
    doc_ids = [row.id for row in spark.range(24_000).orderBy(xxhash64("id")).collect()]
    labels = {doc_id: int(i < 22_000) for i, doc_id in enumerate(doc_ids)}
    texts = {
        doc_id: (prose if label else junk)(doc_id, 20)
        for doc_id, label in labels.items()
    }
    pq.write_table(
        arrow_table(DOCUMENTS, document_rows(texts.items())),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        arrow_table("doc_id bigint, quality int", labels.items()),
        tmp_path / "labels.parquet",
    )
    holdout = {
        doc_id: (prose if doc_id % 2 else junk)(doc_id, 20)
        for doc_id in range(30_000, 30_060)
    }
    filtered_df = corpus_pipeline.filter_quality(
        spark, make_df(spark, DOCUMENTS, document_rows(holdout.items())), str(tmp_path)
    )
    assert_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in holdout if doc_id % 2]
    )


def test_line_dedup_updates_only_rows_with_dropped_lines(spark, corpus_dir):
    rows = document_rows([(1, f"{BANNER}\nété"), (2, BANNER), (3, BANNER), (4, None)])
    cleaned_df = corpus_pipeline.dedup_lines(
        spark, make_df(spark, DOCUMENTS, rows), corpus_dir
    )
    assert_rows(
        cleaned_df,
        [(1, "été", None, "made up", 3), (2, "", None, "made up", 0), *rows[2:]],
    )


def test_decontamination_detects_item_after_line_dedup_removes_its_middle_line(
    spark, corpus_dir
):
    words = ITEM.split()
    multiline_item = "\n".join(
        " ".join(line) for line in (words[:11], words[11:36], words[36:])
    )
    texts = {
        doc_id: f"{prose(doc_id, 80)} {multiline_item} {prose(doc_id + 10, 80)}"
        for doc_id in (1, 2, 3)
    } | {4: CLEAN_TEXTS[4]}
    cleaned_df = corpus_pipeline.dedup_lines(
        spark, make_df(spark, DOCUMENTS, document_rows(texts.items())), corpus_dir
    )
    cleaned_df = materialize_to_parquet(cleaned_df)
    assert [
        row.doc_id for row in cleaned_df.collect() if multiline_item in row.text
    ] == [3]
    assert_rows(
        corpus_pipeline.decontaminate(spark, cleaned_df, corpus_dir).select("doc_id"),
        [(4,)],
    )


def test_decontamination_fits_on_all_texts_of_large_corpus_regardless_of_ids(
    spark, tmp_path, fitted_spaces
):
    items = [(item_id, prose(9000 + item_id, 30)) for item_id in range(100)]
    pq.write_table(
        arrow_table("item_id bigint, text string", items),
        tmp_path / "benchmark.parquet",
    )
    texts = [items[0][1], *(prose(seed, 4000) for seed in range(100))]
    for start_id in (0, 1000):
        docs_df = make_df(spark, DOCUMENTS, document_rows(enumerate(texts, start_id)))
        cleaned_df = corpus_pipeline.decontaminate(spark, docs_df, str(tmp_path))
        assert_rows(
            cleaned_df.select("doc_id"), zip(range(start_id + 1, start_id + len(texts)))
        )
    first_projection, second_projection = (
        space.axes @ space.axes.T for space in fitted_spaces
    )
    assert np.allclose(first_projection, second_projection, atol=0.05)


@parametrize_stages
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, corpus_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_TEXTS[50]),
        (20, CLEAN_TEXTS[51]),
        (20, CLEAN_TEXTS[51]),
        (21, prose(21, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS, document_rows(rows)),
        "score",
        "n_dropped",
        "leaks",
        "ids",
    )
    result_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir))
    num_copies = 1 if name == "simhash_dedup" else 2
    assert_rows(
        result_df.filter("coalesce(doc_id, 20) >= 20").select("doc_id"),
        [(None,), *[(20,)] * num_copies, (21,)],
    )
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == docs_df.dtypes
        assert_columns_preserved(result_df.drop("text").collect())


@parametrize_stages
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert (
        stage(
            spark, materialize_to_parquet(make_df(spark, DOCUMENTS, [])), corpus_dir
        ).collect()
        == []
    )
