"""Tests for strict string-to-numeric casts. All files are synthetic, and some are deliberately malformed."""

import re

import pytest

from barloom.jobs.validation import CONVERTED_BARS, convert_bar_files
from barloom.operators.casts import cast_numeric
from barloom.schemas import INPUT_TABLES, OHLCV
from barloom.sources.provider_files import extract_raw_bar_lines
from tests.builders import day, make_df, collect_sorted

HEADER = "Date,Open,High,Low,Close,Volume"
VALID_NUMBERS = {
    " 12 ": 12,
    "-1.5e2": -150,
    "+.5": 0.5,
    "7.": 7,
    "": None,
    " NaN ": None,
    None: None,
}
INVALID_NUMBERS = [
    "null",
    "-",
    "1,250",
    "nan",
    "Infinity",
    "1e999",
    "0x1F",
    "1d",
    "\t1",
    "１２",
    "100%s",
]


def make_provider_files_df(spark, *bodies):
    rows = [(file_id, "bars", None, body) for file_id, body in enumerate(bodies)]
    return make_df(
        spark, [*rows, (99, "flows", "A", "x")], INPUT_TABLES["provider_files"]
    )


@pytest.mark.parametrize("strict", [True, False])
def test_casts_valid_numbers_and_maps_missing_values_to_null(spark, strict):
    raw_df = make_df(
        spark,
        [(n, text, "kept") for n, text in enumerate(VALID_NUMBERS)],
        "n int, close string, note string",
    )
    expected = [(n, number, "kept") for n, number in enumerate(VALID_NUMBERS.values())]
    assert collect_sorted(cast_numeric(raw_df, ["close"], strict)) == expected


@pytest.mark.parametrize("text", INVALID_NUMBERS)
def test_invalid_value_becomes_null_or_raises_with_column_and_value(spark, text):
    raw_df = make_df(spark, [("1", text)], "open string, close string")
    assert collect_sorted(cast_numeric(raw_df, ["open", "close"], strict=False)) == [
        (1, None)
    ]
    with pytest.raises(Exception, match=re.escape(f"column close holds '{text}'")):
        cast_numeric(raw_df, ["open", "close"]).collect()


def test_conversion_is_atomic_per_file(spark, store):
    bodies = [
        f"{HEADER}\r\n2023-01-01,1,2,3,4,5\r\n  \r\nsoon, 1 ,NaN,,4\r\n2023-01-01,1,2,3,4,5,extra",
        "Date,Volume,Close,Low,High,Open\n2023-01-02,1,1,1,1,1\n\n2023-01-03,-,1, null,1,1\nx,x",
        f'{HEADER}\n"20230101","1","1","1","1","12',
        HEADER,
        "Open,High,Low,Close,Volume\n-,1,1,1,1",
        None,
    ]
    assert collect_sorted(
        convert_bar_files(store, make_provider_files_df(spark, *bodies)).drop("code")
    ) == [
        (0, "converted", 2, None, None, None),
        (1, "failed", None, 2, "low", " null"),
        (2, "failed", None, 1, "volume", '"12'),
        (3, "converted", 0, None, None, None),
        (4, "unreadable", None, None, None, None),
        (5, "unreadable", None, None, None, None),
    ]
    assert collect_sorted(store.table(CONVERTED_BARS).read().drop("code")) == [
        (0, 1, day(1), 1, 2, 3, 4, 5),
        (0, 2, None, 1, None, None, 4, None),
        (0, 3, day(1), 1, 2, 3, 4, 5),
    ]
    with pytest.raises(Exception, match="column volume holds '\"12'"):
        cast_numeric(
            extract_raw_bar_lines(make_provider_files_df(spark, bodies[2])), OHLCV
        ).collect()
