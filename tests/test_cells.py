"""Test cell functions on known cases, and on random input against Python references. All data is synthetic."""

import math
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DoubleType, StringType

from sheetlake.functions import cells, dates, keys, numbers, text
from sheetlake.schemas import AMOUNT_TYPE, FACTOR_TYPE, build_schema
from tests.samples import make_df

property_test_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply(
        function: Callable[[Column], Column],
        values: Sequence,
        data_type: DataType = StringType(),
    ) -> list:
        df = make_df(
            spark,
            build_schema(["cell"], cell=data_type),
            ({"cell": value} for value in values),
        )
        return [result for (result,) in df.select(function(col("cell"))).collect()]

    return apply


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def expect(request, evaluate, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def check(
        function: Callable[[Column], Column],
        cases: dict,
        data_type: DataType = StringType(),
    ) -> None:
        assert dict(zip(cases, evaluate(function, list(cases), data_type))) == cases

    return check


def round_half_up(value: Fraction) -> Decimal:
    unscaled = math.floor(abs(value) * 10**9 + Fraction(1, 2))
    return Decimal(f"{'-' if value < 0 else ''}{unscaled}e-9")


def reference_parse_number(cell: str) -> Decimal | None:
    integer_part, _, fractional_part = re.sub("[^0-9,]", "", cell).partition(",")
    if (
        not (integer_part + fractional_part).isdigit()
        or int(integer_part or 0) >= 10**18
    ):
        return None
    return round_half_up(Fraction(f"0{integer_part}.{fractional_part}0"))


def test_parses_numbers(expect):
    cases = {
        "Rp 1.234,56": "1234.56",
        "-5": 5,
        "12rb": 12,
        "12.5": 125,
        "1,234.56": "1.23456",
        ",5": "0.5",
        "7,": 7,
    }
    cases |= {
        "9" * 18: "9" * 18,
        "0" * 50 + "1": 1,
        "0,0000000005": "1e-9",
        "1," + "4" * 60: "1.444444444",
    }
    unparseable = [
        None,
        "",
        "-",
        ",",
        "######",
        "1,2,3",
        "1" + "0" * 18,
        "9" * 12_000,
        "５",
    ]
    expect(
        numbers.parse_number,
        {cell: Decimal(value) for cell, value in cases.items()}
        | dict.fromkeys(unparseable),
    )
    expect(
        partial(numbers.parse_number, signed=True),
        {"-5": -5, "Rp -1.000": -1000, "5-": 5, "-": None},
    )


@property_test_settings
@given(
    st.lists(
        st.text("000119.,,-#Rp x\xa0\n", max_size=30)
        | st.text("09.,", min_size=17, max_size=26),
        min_size=40,
    )
)
def test_number_parsing_matches_reference_on_random_input(evaluate, raw_cells):
    def is_corrupt(cell: str) -> bool:
        return cell.strip() not in ("", "-") and (
            "x" in cell or reference_parse_number(cell) is None
        )

    assert evaluate(numbers.parse_number, raw_cells) == [
        reference_parse_number(cell) for cell in raw_cells
    ]
    assert evaluate(cells.is_corrupt_number, raw_cells) == [
        is_corrupt(cell) for cell in raw_cells
    ]


def test_detects_corrupt_cells(expect):
    valid = [None, "", " - ", "nan", "None\n", "N/A", "0", "1.234,5", "#5"]
    corrupt = ["IDR", "12abc", "(100)", "NaT", "5\nx"]
    common_cases = dict.fromkeys(valid, False) | dict.fromkeys(corrupt, True)
    expect(
        cells.is_corrupt_number,
        common_cases
        | {"Rp5": False, "RP5": True, "5%": True, "######": True, "1,2,3": True},
    )
    expect(
        cells.is_corrupt_percent,
        common_cases | {"Rp5": True, "5%": False, "######": False, "1,2,3": False},
    )


def test_parses_ratios_and_percentages(expect):
    null_cases = dict.fromkeys([None, "", "-", ".", "NaN", "1.2.3", "1-2"])
    expect(
        numbers.parse_plain_ratio,
        null_cases | {"3.45": 3.45, "3,45": 345, "-1.5x": -1.5, "1e3": 13},
    )
    expect(
        numbers.parse_dot_percent,
        null_cases | {"1.5%": 0.015, "1,5%": None, " +50.\xa0% ": 0.5, "1.5d": None},
    )
    expect(
        numbers.parse_any_percent,
        null_cases | {"1.5%": 0.015, "1,5%": 0.015, "<,5%": 0.005, "1.234,5%": None},
    )


def test_parses_timestamps(expect):
    same_date_variants = [
        "2024-01-05",
        "2024/1/5",
        "05/01/2024",
        "5.1.24",
        "5-1/2024",
        "\xa045296\n",
    ]
    cases = dict.fromkeys(same_date_variants, "2024-01-05") | {
        "2024": "1905-07-16",
        "100": "1900-04-09",
        "106751": "2192-04-08",
        "1/2/68": "2068-02-01",
        "1/2/69": "1969-02-01",
        "29/2/00": "2000-02-29",
        "1678-1-1": "1678-01-01",
        "31.12.2261": "2261-12-31",
        "2025-03-09 02:30": "2025-03-09 02:30",
        "2024-01-05T10:00:59": "2024-01-05 10:00:59",
    }
    invalid = [
        "31/02/2024",
        "29/2/2100",
        "12/31/2024",
        "2024-01-05 24:00",
        "2024-01-05 10:00:60",
        "0/1/24",
    ]
    out_of_range = ["99", "106752", "1677-12-31", "1/1/2262", "1/1/024"]
    unsupported = [
        None,
        "",
        "n/a",
        "2024/01/05 10:00",
        "2024-01-05 10:00:00.5",
        "2024-01-05T10:00Z",
        "٤٥٢٩٦",
    ]
    parseable = {cell: datetime.fromisoformat(value) for cell, value in cases.items()}
    expect(
        dates.parse_timestamp,
        parseable | dict.fromkeys(invalid + out_of_range + unsupported),
    )


def test_month_first_is_only_a_fallback(expect):
    cases = {
        "12/31/2024": datetime(2024, 12, 31),
        "01/02/2024": datetime(2024, 2, 1),
        "13/13/2024": None,
    }
    expect(partial(dates.parse_timestamp, month_first=True), cases)


@property_test_settings
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "a!~é🔥\x1f\N{ZERO WIDTH SPACE}", max_size=6),
        min_size=40,
    )
)
def test_trimming_removes_exactly_unicode_whitespace(evaluate, raw_cells):
    assert evaluate(text.trimmed, raw_cells) == [
        cell.strip(text.WHITE_SPACE) for cell in raw_cells
    ]
    assert evaluate(lambda cell: cell.rlike(rf"\A{text.PADDING}\z"), raw_cells) == [
        not cell.strip(text.WHITE_SPACE) for cell in raw_cells
    ]


def test_normalizes_text_and_column_names(expect):
    expect(text.canonical, {"\tCafé Straße\xa0": "CAFÉ STRASSE", " ": "", None: None})
    headers = {
        "Pesanan (SKU)": "pesanan_sku",
        "\xa0Rasio 25% ": "rasio_25",
        "A.b/c-d\te": "abcd\te",
    }
    expect(text.column_name, headers | {"(%)": "", None: ""})


def test_rounds_half_to_even(expect):
    cases = {
        "0.5": 0,
        "1.5": 2,
        "2.5": 2,
        "2.500000001": 3,
        "999999999999999998.5": 999999999999999998,
    }
    expect(
        numbers.round_half_even,
        {Decimal(value): rounded for value, rounded in cases.items()},
        AMOUNT_TYPE,
    )


@property_test_settings
@given(
    st.lists(
        st.integers(-(10**34), 10**34) | st.integers(-(10**12), 10**12), min_size=20
    ),
    (st.integers(1 - 10**18, 10**18 - 1) | st.integers(-5000, 5000)).filter(bool),
)
def test_division_is_exact(evaluate, unscaled_amounts, unscaled_factor):
    amounts = [Decimal(f"{value}e-9") for value in unscaled_amounts]
    factor = Decimal(f"{unscaled_factor}e-3")
    quotients = evaluate(
        lambda amount: numbers.divide_amount(amount, lit(factor).cast(FACTOR_TYPE)),
        amounts,
        AMOUNT_TYPE,
    )
    assert quotients == [
        round_half_up(Fraction(amount) / Fraction(factor)) for amount in amounts
    ]


def test_division_rounds_only_once(expect):
    factor = lit(Decimal("200000000000000.001")).cast(FACTOR_TYPE)
    near_midpoint_cases = {
        Decimal(100_000): Decimal(0),
        Decimal("100000.000000001"): Decimal("1e-9"),
        None: None,
    }
    expect(
        lambda amount: numbers.divide_amount(amount, factor),
        near_midpoint_cases,
        AMOUNT_TYPE,
    )


def test_numbers_are_formatted_as_shortest_plain_decimal_for_hashing(expect):
    amounts = {
        Decimal(1200): "1200",
        Decimal("0.50"): "0.5",
        Decimal(0): "0",
        Decimal("1e-9"): "0.000000001",
    }
    expect(numbers.amount_text, amounts | {None: None}, AMOUNT_TYPE)
    doubles = {
        0.68 / 100: "0.0068",
        -0.015: "-0.015",
        -1e-12: "0",
        1e-5: "0.00001",
        1e35: "1" + "0" * 35,
        None: None,
    }
    expect(numbers.double_text, doubles, DoubleType())


def test_fingerprint_skips_nulls_unless_null_token_is_set(expect):
    def fingerprint_with_literals(
        cell: Column, null_token: str | None = None
    ) -> Column:
        return keys.fingerprint(lit("é"), cell, lit("b"), null_token=null_token)

    expect(
        fingerprint_with_literals,
        {
            None: sha256("é||b".encode()).hexdigest(),
            "": sha256("é||||b".encode()).hexdigest(),
        },
    )
    expect(
        partial(fingerprint_with_literals, null_token="?"),
        {None: sha256("é||?||b".encode()).hexdigest()},
    )
