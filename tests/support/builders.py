"""Builders for small test inputs. All responses, pages and workbooks, including malformed ones, are synthetic."""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from stallbook import schemas
from stallbook.schemas import Table
from stallbook.sources.layout import ROW_CLASSES

DAY = date(2025, 3, 20)
INPUT_TABLES = {
    table.name: table for table in vars(schemas).values() if isinstance(table, Table)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(hours: float, day: date = DAY) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(hours=hours)


def arrow_table(table: Table | str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null."""
    types = (Table("rows", table) if isinstance(table, str) else table).types
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in types.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows],
        schema,
    )


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table, rows), table if isinstance(table, str) else table.ddl
    )


def write_tables(folder: Path, **rows_by_table: Iterable[tuple | Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(table, rows_by_table.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def write_stream_file(
    source_dir: Path, table: Table, rows: Iterable[tuple | Mapping]
) -> None:
    """Add one Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def make_response(response_id: int, endpoint: str, body, **overrides) -> dict:
    """Build an API response row, serializing ``body`` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "account_id": 1,
        "run_id": 1,
        "request_no": 1,
        "attempt": 1,
        "fetched_at": timestamp_at(9),
        "status": 200,
    }
    return {
        **defaults,
        "response_id": response_id,
        "endpoint": endpoint,
        "body": text,
        **overrides,
    }


def poll(
    response_id: int,
    hours: float,
    views: int,
    spent: float = 0,
    campaign: int = 1,
    day: date = DAY,
) -> dict:
    """Build a response with one campaign's counters for ``day``, received ``hours`` into ``DAY`` in business time."""
    body = [
        {"advertId": campaign, "dates": [day.isoformat()], "views": views, "sum": spent}
    ]
    return make_response(
        response_id, "ad_stats", body, fetched_at=timestamp_at(hours - 3)
    )


def make_price_item(offer_id, product_id, min_price, price) -> dict:
    return {
        "offer_id": offer_id,
        "product_id": product_id,
        "price": {"min_price": min_price, "price": price},
    }


def ranking_html(*rows: Sequence[str]) -> str:
    row_contents = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return (
        "<table>"
        + "".join(
            f'<tr class="{" ".join(ROW_CLASSES)}">{row}</tr>' for row in row_contents
        )
        + "</table>"
    )


def offer_html(
    sku: str | None, price: str | None, display_price: str | None, *hrefs: str
) -> str:
    text_by_marker = {
        "offer-id": sku,
        "price-cell": price,
        "showcase-cell": display_price,
    }
    cells = [
        f'<div data-e2e="{marker}">{text}</div>'
        for marker, text in text_by_marker.items()
        if text is not None
    ]
    cells += [f'<a href="{href}">open</a>' for href in hrefs]
    return (
        '<tr data-e2e-row-offer-id="1">'
        + "".join(f"<td>{cell}</td>" for cell in cells)
        + "</tr>"
    )


def pagination_html(*titles: str) -> str:
    buttons = "".join(f'<button title="{title}">.</button>' for title in titles)
    return f'<div class="footer ___pages___n7lSe"><div>pages</div>{buttons}</div>'


def make_workbook(*rows: Sequence, shared_strings: bool = True) -> bytes:
    """Build an XLSX file, omitting empty rows. The first sheet is stored as sheet2.xml; sheet1.xml is a decoy."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    string_table: list[str] = []

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text_runs = (
            f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        )
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text_runs}</is></c>'
        string_table.append(f"<si>{text_runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_relationships(**targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{office_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{"".join(entries)}</Relationships>'

    sheet_data = "".join(
        f'<row r="{row_no}">'
        + "".join(
            render_cell(f"{column}{row_no}", v) for column, v in zip("ABCDEF", row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
        if row
    )
    parts = {
        "_rels/.rels": render_relationships(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{office_ns}"><sheets>'
        '<sheet name="Report" sheetId="7" r:id="first"/><sheet name="Decoy" sheetId="1" r:id="second"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            first=("worksheet", "/xl/worksheets/sheet2.xml"),
            second=("worksheet", "worksheets/sheet1.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(string_table)}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def evaluate(
    spark: SparkSession,
    column_fn: Callable[..., Column],
    schema: str,
    rows: Iterable[tuple],
) -> list:
    """Apply a column function to the rows and return the results in input order."""
    input_df = make_df(spark, schema, rows)
    return [
        value
        for (value,) in input_df.select(
            column_fn(*map(input_df.__getitem__, input_df.columns))
        ).collect()
    ]
