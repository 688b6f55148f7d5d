"""Strictly typed JSON access using Spark's variant type. These helpers accept and return SQL expressions.

``from_json`` returns null for missing keys, JSON nulls and type mismatches alike, and casts coerce
"7" to 7. The load jobs handle these cases differently, and a variant distinguishes them: a missing key is a
SQL null, whereas a JSON null is a value.
"""

from __future__ import annotations

_END_SENTINEL = "stallbook:end-of-document"


def parse_json_document(text: str) -> str:
    """Parse a JSON string for use with ``is_valid`` and ``get_json_value``.

    Spark's parser stops after the first value and would accept '[1] junk'. To detect this, the input is wrapped
    in an array whose second element is a sentinel, which is only reached if there is no trailing content.
    """
    return f"""try_parse_json('[' || {text} || ',"{_END_SENTINEL}"]')"""


def is_valid(document: str) -> str:
    return f"(try_variant_get({document}, '$[1]', 'string') <=> '{_END_SENTINEL}')"


def get_json_value(document: str, path: str, data_type: str = "variant") -> str:
    """Extract the value at a path such as '$.data.items', or null if missing or not castable to ``data_type``."""
    return f"try_variant_get({document}, '$[0]{path.removeprefix('$')}', '{data_type}')"


def object_type(*keys: str) -> str:
    """Build the struct type that selects ``keys`` from a JSON object. Non-object values cast to null."""
    return "struct<" + ",".join(f"`{key}`:variant" for key in keys) + ">"


def strict_cast(value: str, data_type: str) -> str:
    """Cast a JSON string to 'string', an integer to 'bigint', or any number to another type; otherwise return null."""
    type_predicate = (
        f"= '{data_type.upper()}'"
        if data_type in ("string", "bigint")
        else "NOT IN ('STRING', 'BOOLEAN')"
    )
    return f"if(schema_of_variant({value}) {type_predicate}, try_cast({value} AS {data_type}), NULL)"


def strict_cast_or_default(value: str, data_type: str, default: str = "0") -> str:
    """Apply ``strict_cast``, returning ``default`` for a missing key. A JSON null still returns null."""
    return f"if({value} IS NULL, {default}, {strict_cast(value, data_type)})"


def is_type_mismatch(value: str, result: str) -> str:
    """Check whether casting ``value`` produced a null ``result`` for any reason other than a JSON null."""
    return f"({result} IS NULL AND NOT is_variant_null({value}))"


def parse_iso_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd date, or return null. A plain cast would also accept '2025'."""
    return rf"try_cast(regexp_extract({text}, r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z', 0) AS date)"
