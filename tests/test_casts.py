from __future__ import annotations

import itertools
import math
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from lendmart.functions.casts import lenient_cast
from lendmart.functions.sqltext import literal
from lendmart.operators.conform import MissingColumnsError, conform_to_schema
from lendmart.runtime import create_local_dataframe

WHITESPACE = " \t\n\v\f\r"


def read_int(text: str) -> int | None:
    match = re.fullmatch(r"([+-]?)([0-9]*)(?:\.([0-9]*))?", text.strip(WHITESPACE))
    if not match or not (match[2] or match[3]):
        return None
    number = int(f"{match[1]}0{match[2]}")
    return number if -(2**31) <= number < 2**31 else None


def read_float(text: str) -> float | None:
    text = text.strip(WHITESPACE)
    if not text.isascii() or "_" in text or text != text.strip():
        return None
    try:
        with np.errstate(over="ignore"):
            return float(np.float32(float(text)))
    except ValueError:
        return None


def read_date(text: str) -> date | None:
    match = re.fullmatch(
        r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?",
        text.strip(WHITESPACE),
        re.DOTALL,
    )
    try:
        return date(*(int(part or 1) for part in match.groups())) if match else None
    except ValueError:
        return None


def cast_all(spark, texts, data_type):
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    return dict(df.select("text", lenient_cast("text", data_type)).collect())


def assert_cast_matches_python(spark, texts, data_type):
    parse = {"int": read_int, "float": read_float, "date": read_date}[data_type]
    mismatches = {
        text: value
        for text, value in cast_all(spark, texts, data_type).items()
        if repr(value) != repr(parse(text))
    }
    assert mismatches == {}


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                "3.0": 3,
                "3.7": 3,
                "-3.7": -3,
                " 7 ": 7,
                ".5": 0,
                "+12": 12,
                "0007": 7,
                "-2147483648": -(2**31),
            },
        ),
        (
            "int",
            dict.fromkeys(
                [
                    "",
                    "abc",
                    "8_",
                    "1e2",
                    "2147483648",
                    "-",
                    ".",
                    "1-2",
                    "７",
                    "\x017",
                    None,
                ]
            ),
        ),
        ("int", {"0.99999999999999999999": 0}),
        ("bigint", {"2147483648.9": 2**31}),
        (
            "float",
            {
                "1.5": 1.5,
                " -2e1 ": -20.0,
                ".5": 0.5,
                "INF": math.inf,
                "-Infinity": -math.inf,
                "1e39": math.inf,
            },
        ),
        (
            "float",
            dict.fromkeys(
                ["", "1,250.00", "1.5f", "1d", "0x1p3", "1_0", "$5", "n/a", "1e", None]
            ),
        ),
        (
            "date",
            {
                "2023-3-1": date(2023, 3, 1),
                "2024": date(2024, 1, 1),
                " 2023-05-01T23:59:59+12:00": date(2023, 5, 1),
            },
        ),
        (
            "date",
            dict.fromkeys(
                [
                    "2023-02-30",
                    "01/03/2023",
                    "12345-1-01",
                    "+2023-01-01",
                    "0000-01-01",
                    "2023-01 x",
                    None,
                ]
            ),
        ),
        ("string", {"": None, " a ": " a ", "007": "007"}),
    ],
)
def test_lenient_cast_known_values(spark, kind, expected):
    assert cast_all(spark, expected, kind) == expected


@pytest.mark.parametrize(
    ("kind", "alphabet"), [("int", "01-+. \x01e"), ("float", "01-+.ed \x01")]
)
def test_lenient_cast_matches_python_for_all_short_strings(spark, kind, alphabet):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    assert_cast_matches_python(spark, texts, kind)


@pytest.mark.parametrize("kind", ["int", "float", "date"])
@search(max_examples=5, deadline=None, database=None)
@given(data=st.data())
def test_lenient_cast_matches_python_for_random_strings(spark, kind, data):
    tokens = st.sampled_from(
        [
            "2023",
            "-01",
            "-1",
            "-13",
            "9",
            "0",
            ".",
            "-",
            "+",
            "e",
            "T",
            " ",
            "\n",
            "nan",
            "Inf",
            "x",
            "٣",
        ]
    )
    texts = data.draw(
        st.lists(st.lists(tokens, max_size=5).map("".join), min_size=150, max_size=150)
    )
    assert_cast_matches_python(spark, texts, kind)


def test_conform_preserves_order_and_undeclared_columns_and_ignores_case(spark):
    raw_df = create_local_dataframe(
        spark, [("007", "41.0", "2023-01-01")], "Branch string, AGE string, Day string"
    )
    typed_df = conform_to_schema(raw_df, {"day": "date", "age": "int"})
    assert typed_df.dtypes == [("Branch", "string"), ("age", "int"), ("day", "date")]
    assert tuple(typed_df.first()) == ("007", 41, date(2023, 1, 1))


def test_conform_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="age, day"):
        conform_to_schema(spark.range(1), {"id": "int", "age": "int", "day": "date"})


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "${spark.master}",
        "a\nb",
        -1.5e-7,
        math.inf,
        date(1, 1, 1),
        None,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
