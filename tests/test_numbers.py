import math
from datetime import datetime
from functools import partial

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise.functions import numbers
from stintwise.functions.numbers import Range

PARSE_CASES = {
    numbers.coerce_number: {
        "3": 3.0,
        " 3.0\u00a0": 3.0,
        "-2.5e1": -25.0,
        "+.5": 0.5,
        "1d": None,
        "NaN": None,
        "inf": None,
        "1e999": None,
        "9" * 400: None,
        "\\N": None,
        "1,5": None,
        "٣": None,
        "3\n4": None,
        "": None,
        None: None,
    },
    numbers.coerce_integer: {
        "3": 3,
        " -3.0 ": -3,
        "3e1": 30,
        "12.5": None,
        "9007199254740993": 9007199254740993,
        "1e30": None,
        "9" * 30: None,
        "1d": None,
        "": None,
        None: None,
    },
    numbers.duration_seconds: {
        "22.5": 22.5,
        "\t24 ": 24.0,
        "1:02.500": 62.5,
        "1:75": 135.0,
        "0.000": 0.0,
        "17:05:23": None,
        "-3": None,
        ".5": None,
        "23.": None,
        "2.3e1": None,
        "21.9s": None,
        ":30": None,
        "": None,
        None: None,
    },
    numbers.coerce_timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2018-11-04 ": datetime(2018, 11, 4),
        "2023-02-29": None,
        "2023-2-1": None,
        "0000-01-01": None,
        "2023-02-01 10:00": None,
        "": None,
        None: None,
    },
}


@pytest.mark.parametrize("parse", PARSE_CASES, ids=lambda parse: parse.__name__)
def test_parsers_return_null_for_malformed_input(evaluate, parse):
    assert (
        dict(zip(PARSE_CASES[parse], evaluate(parse, list(PARSE_CASES[parse]))))
        == PARSE_CASES[parse]
    )


def test_coerce_timestamp_accepts_custom_pattern(evaluate):
    parse = partial(numbers.coerce_timestamp, pattern="dd-MM-yyyy")
    assert evaluate(parse, ["22-07-2018", "31-02-2018"]) == [
        datetime(2018, 7, 22),
        None,
    ]


def test_non_finite_numbers_become_null(evaluate):
    values = [1.5, -0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite, values, "double") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numbers.finite, [-(2**63)], "bigint") == [-(2**63)]


@given(
    thousandths=st.lists(st.integers(-(10**6), 10**6), min_size=100, max_size=100),
    decimals=st.integers(0, 3),
)
def test_round_half_even_matches_numpy(evaluate, thousandths, decimals):
    values = [1.015, 2.5, 3.5, *[value * 5 / 1000 for value in thousandths]]
    rounded = evaluate(
        partial(numbers.round_half_even, decimals=decimals), values, "double"
    )
    assert rounded == list(np.round(values, decimals))


def test_round_to_integer_returns_null_on_overflow(evaluate):
    assert evaluate(
        numbers.round_to_integer, [2.5, 3.5, -0.5, 1e300, None], "double"
    ) == [2, 4, 0, None, None]


def test_range_bounds_are_inclusive(evaluate):
    values = [0.9, 1.0, 60.0, 60.1, math.nan, None]
    assert evaluate(Range(1, 60).keep, values, "double") == [
        None,
        1.0,
        60.0,
        None,
        None,
        None,
    ]
    assert evaluate(Range(low=1).contains, [0, 1, 999, None], "bigint") == [
        False,
        True,
        True,
        None,
    ]


def test_clamp_preserves_nulls(evaluate):
    assert evaluate(
        partial(numbers.clamp, low=0, high=25), [-3, 7, 26, None], "bigint"
    ) == [0, 7, 25, None]


def test_coerce_integer_uses_fast_path_for_digit_only_strings(evaluate, monkeypatch):
    assert evaluate(
        numbers.coerce_integer, ["9" * 19, str(2**63 - 1), "7\n", ""]
    ) == [None, 2**63 - 1, 7, None]
    monkeypatch.setattr(numbers, "_part", lambda text, pattern: F.lit("-1"))
    assert evaluate(numbers.coerce_integer, ["0", "007", "9" * 18, "3.0"]) == [
        0,
        7,
        10**18 - 1,
        -1,
    ]
