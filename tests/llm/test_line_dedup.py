from __future__ import annotations

import duckdb
import pytest

from stallbook.llm import __main__ as command_line
from stallbook.llm.line_dedup import drop_common_lines, index_lines
from stallbook.llm.perfect_hash import RESIDENT_BYTES
from stallbook.llm.queries import LINE_DEDUP_SQL
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

BANNER = "Accept all our cookies"
parametrize_probe_modes = pytest.mark.parametrize(
    "resident_bytes", [RESIDENT_BYTES, -1]
)


@parametrize_probe_modes
def test_applies_dedup_rules_to_edge_case_rows(spark, resident_bytes):
    short = "é" * 19
    rare = "this line is in two documents"
    accented = "É" * 20
    long = prose(0, 300_000)
    cases = [
        (
            1,
            f"{BANNER}\nown\n{short}\n{rare}\n{accented}",
            f"own\n{short}\n{rare}\n{accented}",
            5,
            1,
        ),
        (
            2,
            f" \t{BANNER.upper()}\r\n{short}\n{accented}\n",
            f"{short}\n{accented}\n",
            4,
            1,
        ),
        (3, f"{BANNER}\n{BANNER}", "", 2, 2),
        (4, f"{rare}\n{BANNER}", rare, 2, 1),
        (4, f"{rare}\n{BANNER}", rare, 2, 1),
        (
            5,
            f"{long}\n{BANNER}\n\N{NO-BREAK SPACE}{BANNER}",
            f"{long}\n\N{NO-BREAK SPACE}{BANNER}",
            3,
            1,
        ),
        (6, *[f"{BANNER}\n{short}\n{accented.lower()}\n{BANNER}"] * 2, 4, 0),
        (7, None, "", 1, 0),
        (8, "", "", 1, 0),
        (None, f"{BANNER}\n{rare}", rare, 2, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "n_lines"
    )
    cleaned_df = drop_common_lines(
        docs_df, index_lines(docs_df), resident_bytes=resident_bytes
    )
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_columns_preserved(cleaned_df.drop("text").collect())


@parametrize_probe_modes
def test_empty_input_returns_no_rows(spark, resident_bytes):
    docs_df = documents(spark, [])
    assert (
        drop_common_lines(
            docs_df, index_lines(docs_df), resident_bytes=resident_bytes
        ).collect()
        == []
    )


def test_index_is_reusable_across_thresholds_without_shuffling_text(spark):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", f"'{BANNER}\\nshared by two, number ' || id DIV 2 AS text"
    )
    index = index_lines(docs_df, keys_per_shard=16)
    for min_documents, expected_dropped in ((2, 599 + 300), (3, 599), (601, 0)):
        cleaned_df = drop_common_lines(docs_df, index, min_documents)
        assert cleaned_df.groupBy().sum("n_dropped").first() == (expected_dropped,)
    assert "Exchange" not in cleaned_df._jdf.queryExecution().executedPlan().toString()


def test_cli_output_on_sample_matches_reference_sql(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["line_dedup", "--data-dir", sample_dir, "--save", str(tmp_path / "lines")]
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_rows(
        spark.read.parquet(str(tmp_path / "lines")),
        connection.sql(LINE_DEDUP_SQL).fetchall(),
    )
