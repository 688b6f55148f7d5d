from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, expr

from stallbook.functions import clock, json_values, numbers, payloads, text
from tests.support.builders import evaluate

NBSP = "\N{NO-BREAK SPACE}"
NARROW_SPACE = "\N{NARROW NO-BREAK SPACE}"

TEXT_CASES = {
    numbers.parse_revenue: {
        f"1{NBSP}234{NBSP}567 ₽": 1234567,
        f"1{NARROW_SPACE}234 ₽": 1234,
        "-500 ₽": 500,
        "1 234,56 ₽": 56,
        "1,2 млн ₽": None,
        "млн ₽ 5 ₽": None,
        "1234": None,
        "9" * 20 + "₽": None,
    },
    numbers.parse_decimal_comma: {
        "12,5 %": 12.5,
        "<0,1%": 0.1,
        "-3,4": 3.4,
        "12.5": 12.0,
        "1 234,5": 1.0,
        ",5": 0.5,
        "1,2,3": None,
        ",": None,
        "—": None,
    },
    numbers.parse_price: {
        f"1{NBSP}299 ₽": 1299,
        "-50 ₽": -50,
        "1 299,50 ₽": 129950,
        "990 ₽1 200 ₽": 9901200,
        "1 990 ₽-15%": None,
        "-": None,
        "": None,
        str(2**63): None,
    },
    numbers.sku_to_long: {
        " 007 ": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "-7": None,
        "7\n": None,
        "7.0": None,
    },
    numbers.parse_plain_decimal: {
        "4.5": 4.5,
        "-3": -3.0,
        "4,5": None,
        "1e3": None,
        "NaN": None,
        "1d": None,
    },
    text.trim_text: {
        f"{NBSP} a {NBSP} b\n{NARROW_SPACE}": f"a {NBSP} b",
        " \t ": "",
        "a ": "a",
    },
    text.absolute_url: {"//a.example//b": "https://a.example//b", "/b": "/b"},
    text.letters_and_digits: {"ООО «А-1» ²": "ОООА1"},
    text.distinct_words: {
        "Чаи\N{COMBINING BREVE}, чай 2шт_x": ["чай", "2шт", "x"],
        "🎁": [],
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_parses_and_normalizes_text(spark, function):
    cases = {**TEXT_CASES[function], None: None}
    assert evaluate(spark, function, "text string", zip(cases)) == list(cases.values())


def test_sku_to_text_formats_spreadsheet_numbers_as_integers(spark):
    cases = {
        123.9: "123",
        1234567890.0: "1234567890",
        -1.5: "-1",
        1e20: "1" + "0" * 20,
        float("nan"): None,
    }
    assert evaluate(spark, numbers.sku_to_text, "number double", zip(cases)) == list(
        cases.values()
    )


def cofinancing(spark, pairs):
    return evaluate(
        spark, numbers.cofinancing_ratio, "mine bigint, shown bigint", pairs
    )


def test_cofinancing_rounds_ties_by_exact_binary_value(spark):
    pairs = [
        (price, display_price)
        for price in (160, -160, 800, 20000)
        for display_price in range(price - 900, price + 900)
    ]
    assert cofinancing(spark, pairs) == [
        round((price - display_price) / price, 4) for price, display_price in pairs
    ]
    assert cofinancing(spark, [(0, 10), (2**63 - 1, -(2**63))]) == [None, 2.0]


@given(
    st.lists(
        st.tuples(st.integers(1, 10**7), st.integers(-(10**12), 10**12)), min_size=100
    )
)
def test_cofinancing_matches_python_for_arbitrary_prices(spark, pairs):
    assert cofinancing(spark, pairs) == [
        round((price - display_price) / price, 4) for price, display_price in pairs
    ]


def test_business_date_rolls_over_at_21_utc(spark):
    def get_business_days(**options):
        timestamps = [
            (datetime(2025, 3, 20, 20, 59, 59, 999999),),
            (datetime(2025, 3, 20, 21),),
        ]
        dates = evaluate(
            spark,
            lambda utc: clock.to_business_date(utc, **options),
            "utc timestamp_ntz",
            timestamps,
        )
        return [business_date.day for business_date in dates]

    assert get_business_days() == [20, 21]
    assert get_business_days(days_back=1) == [19, 20]
    assert get_business_days(utc_offset=timedelta(0)) == [20, 20]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 15, 999999)

    def apply(column_fn):
        return evaluate(spark, column_fn, "time timestamp_ntz", [(dst_gap_time,)])[0]

    assert apply(lambda time: clock.truncate_time(time, "second")) == datetime(
        2025, 3, 9, 2, 30, 15
    )
    assert apply(lambda time: clock.truncate_time(time, "hour")) == datetime(
        2025, 3, 9, 2
    )
    assert (
        apply(lambda time: clock.to_utc_ntz(clock.to_utc_instant(time))) == dst_gap_time
    )


def evaluate_on_texts(spark, sql_expr: str, texts) -> list:
    return evaluate(spark, lambda _: expr(sql_expr), "text string", zip(texts))


def test_only_well_formed_json_documents_are_valid(spark):
    valid = ["null", " [1] ", '"a"', '{"a": {"b": []}}']
    invalid = [
        None,
        "",
        "[1] x",
        "[1][2]",
        "1,2",
        "1]",
        "[1",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
    ]
    actual = evaluate_on_texts(
        spark,
        json_values.is_valid(json_values.parse_json_document("text")),
        valid + invalid,
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    "data_type, expected",
    [
        ("bigint", [0, None, 7, None, None, None, None]),
        ("decimal(18,2)", [0, None, 7, Decimal("2.68"), None, None, None]),
    ],
)
def test_strict_cast_defaults_missing_values_but_not_null_or_mistyped_ones(
    spark, data_type, expected
):
    bodies = [
        "{}",
        *(
            f'{{"n": {value}}}'
            for value in ("null", "7", "2.675", '"7"', "true", 2**63)
        ),
    ]
    value_expr = json_values.get_json_value(
        json_values.parse_json_document("text"), "$.n"
    )
    assert (
        evaluate_on_texts(
            spark, json_values.strict_cast_or_default(value_expr, data_type), bodies
        )
        == expected
    )


def test_parse_iso_date_requires_valid_yyyy_mm_dd(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-3-9": None,
        "2025": None,
        None: None,
    }
    assert evaluate_on_texts(spark, json_values.parse_iso_date("text"), cases) == list(
        cases.values()
    )


def test_comparison_periods_handle_leap_day(spark):
    (periods,) = evaluate(
        spark,
        lambda day: array(*payloads.comparison_periods(day)),
        "day date",
        [(date(2024, 3, 1),)],
    )
    assert periods == [("2024-02-29", "2024-03-01"), ("2024-02-27", "2024-02-28")]


def test_price_payload_uses_minimal_json_escaping(spark):
    schema = "min_price decimal(18,2), price decimal(18,2), offer_id string, product_id bigint"
    assert evaluate(
        spark,
        payloads.price_update_payload,
        schema,
        [(Decimal(0), Decimal("9.5"), 'Я/"\\\n🎁', 7)],
    ) == [
        r'{"prices":[{"min_price":"0.00","price":"9.50","offer_id":"Я/\"\\\n🎁","product_id":7}]}'
    ]
