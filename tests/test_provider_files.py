"""Tests for parsing provider files. All files are synthetic; some are deliberately malformed."""

import csv
import datetime as dt
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.jobs.validation import BAR_FILE_REJECTS, validate_bar_files
from barloom.plans.readers import read_listing_files
from barloom.schemas import INPUT_TABLES, INVESTOR_LABELS
from barloom.sources import provider_files
from barloom.sources.tables import Tables
from tests.builders import day, make_df, collect_sorted
from tests.comparison import assert_same_table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LISTING_HEADER = ("Symbol", "Name", "Market", "Sector", "Industry")
BAR_HEADER = "Date,Open,High,Low,Close,Volume"


def make_provider_files_df(spark, kind, *bodies, code="A"):
    rows = [(file_id, kind, code, body) for file_id, body in enumerate(bodies)]
    return make_df(spark, rows, INPUT_TABLES["provider_files"])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.tuples(*[st.text('a0,"\n\r \\한', max_size=5)] * 5), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_listings_round_trip_through_csv(spark, records, quoting):
    body = io.StringIO()
    csv.writer(body, quoting=quoting).writerows([LISTING_HEADER, *records])
    listings_df = provider_files.listing_records(
        make_provider_files_df(spark, "listing", body.getvalue())
    )
    assert collect_sorted(listings_df) == [
        (0, record_no, *(field or None for field in record))
        for record_no, record in enumerate(records, start=1)
        if record[0]
    ]


def test_listing_parser_matches_csv_module(spark, data_root):
    folder, expected = str(data_root / "sf0.1"), []
    for file in (
        Tables(spark, folder)["provider_files"].filter("kind = 'listing'").collect()
    ):
        buffer = io.StringIO(
            (file.body or "").removeprefix(BYTE_ORDER_MARK), newline=""
        )
        header, *records = list(filter(None, csv.reader(buffer))) or [[]]
        for record_no, record in enumerate(records, start=1):
            row = {
                name.replace("Code", "Symbol"): value
                for name, value in zip(header, record)
            }
            if len(record) == len(header) and row.get("Symbol"):
                fields = (row.get(name) or None for name in LISTING_HEADER)
                expected.append((file.file_id, record_no, *fields))
    assert collect_sorted(read_listing_files(spark, folder)) == sorted(expected)


def test_malformed_listing_records_are_skipped_without_renumbering(spark):
    malformed_csv = f'{BYTE_ORDER_MARK}Name,Code\n\nx,001\nshort\n"a"b,002\n\r\nit"s,003\n"unclosed,004'
    listings_df = provider_files.listing_records(
        make_provider_files_df(spark, "listing", malformed_csv, None, "", "Name\nx")
    )
    assert collect_sorted(listings_df, "record_no", "code", "name") == [
        (1, "001", "x"),
        (4, "003", 'it"s'),
    ]


def test_long_field_is_not_truncated(spark):
    industry = 'a "b",\n' * 100_000
    body = 'Code,Industry\n1,"' + industry.replace('"', '""') + '"'
    listings_df = provider_files.listing_records(
        make_provider_files_df(spark, "listing", body)
    )
    assert listings_df.first().industry == industry


def test_all_provider_layouts_parse_to_same_ohlcv(spark, store):
    bodies = (
        "날짜,시가,고가,저가,종가,거래량,거래대금,등락률\r\n2023-01-01,1,4,0,2,9,18,-25\r\n",
        f"{BYTE_ORDER_MARK}{BAR_HEADER},Change\n2023-01-02,1,4,0,2,9,-.25",
        "Date,High,Low,Open,Close,Volume,Adj Close\n2023-01-03,4.0,0.,1.0,2.0,0.9E1,1.5",
        '"Date","Open","High","Low","Close","Volume"\n"20230104","1","4","0","2","9"',
    )
    bars_df = validate_bar_files(store, make_provider_files_df(spark, "bars", *bodies))
    assert collect_sorted(bars_df.drop("code")) == [
        (day(1), 1, 4, 0, 2, 9, None, -25, 0),
        (day(2), 1, 4, 0, 2, 9, None, -25, 1),
        (day(3), 1, 4, 0, 2, 9, 1.5, None, 2),
        (day(4), 1, 4, 0, 2, 9, None, None, 3),
    ]
    assert store.table(BAR_FILE_REJECTS).read().isEmpty()


def test_csv_folder_bars_are_deduplicated_by_latest_modification_time(spark, tmp_path):
    close_by_file = {
        "b/000020.csv": 1,
        "a/000020.csv": 2,
        "a/^HOME.csv": 3,
        "a/notes.txt": 4,
    }
    for name, close in close_by_file.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"{BAR_HEADER}\n2023-01-01,1,1,1,{close},1")
        os.utime(path, (close, close))
    files_df = provider_files.read_csv_folder(spark, str(tmp_path), "bars")
    bars_df = provider_files.accepted_bars(provider_files.checked_bar_lines(files_df))
    assert collect_sorted(bars_df, "code", "close") == [("000020", 2), ("^HOME", 3)]


def test_file_stem_is_used_verbatim_as_code(spark, tmp_path):
    codes = ["A+B", "A B", "A%2BB", "100%", " 20 ", "삼성+", "a.csv", "x&y=z"]
    for code in codes:
        (tmp_path / f"{code}.csv").write_text(BAR_HEADER)
    files_df = provider_files.read_csv_folder(spark, str(tmp_path), "bars")
    assert collect_sorted(files_df, "code") == [(code,) for code in sorted(codes)]


def test_invalid_lines_are_quarantined_with_reason_and_do_not_override_valid_lines(
    spark, store
):
    reason_by_line = {
        "2023-01-01,1,1,1": "field_count",
        '"2023-01-01","1","1","1","1","1': "field_count",
        "2023-02-29,1,1,1,1,1": "bad_date",
        "2023-1-1,1,1,1,1,1": "bad_date",
        "0000-01-01,1,1,1,1,1": "bad_date",
        **{
            f"2023-01-01,1,1,1,1,{text}": "bad_number"
            for text in ("", "-", "NaN", "null", "Infinity", "1e999", "1d", " 1", "0x1")
        },
    }
    older_csv = f"{BAR_HEADER}\n2023-01-01,1,1,1,5,1\n2023-01-01,1,1,1,6,1\n2023-01-02,1,1,1,7,1"
    newer_csv = "\n".join([BAR_HEADER, *reason_by_line, "2023-01-02,1,1,1,8,1"])
    bars_df = validate_bar_files(
        store, make_provider_files_df(spark, "bars", older_csv, newer_csv)
    )
    assert collect_sorted(bars_df, "date", "close", "file_id") == [
        (day(1), 6, 0),
        (day(2), 8, 1),
    ]
    assert collect_sorted(
        store.table(BAR_FILE_REJECTS).read(), "file_id", "line_no", "reason"
    ) == [
        (1, line_no, reason)
        for line_no, reason in enumerate(reason_by_line.values(), start=1)
    ]


def test_invalid_file_is_rejected_once(spark):
    invalid_df = make_provider_files_df(
        spark, "bars", None, "", "<html>\n<p>\n</html>", "Date,Close\n1,1", BAR_HEADER
    )
    missing_code_df = make_provider_files_df(
        spark, "bars", f"{BAR_HEADER}\n2023-01-01,1,1,1,1,1", code=None
    )
    lines_df = provider_files.checked_bar_lines(invalid_df.union(missing_code_df))
    assert collect_sorted(
        provider_files.rejected_bar_lines(lines_df), "reason", "file_id", "line_no"
    ) == [
        ("missing_code", 0, None),
        ("no_lines", 4, None),
        *(("unreadable_file", file_id, None) for file_id in range(4)),
    ]


@pytest.mark.parametrize(
    "read",
    [
        provider_files.listing_records,
        provider_files.checked_bar_lines,
        provider_files.daily_flows,
    ],
)
def test_parsing_is_independent_of_chunk_size(spark, data_root, monkeypatch, read):
    files_df = Tables(spark, str(data_root / "sf0.1"))["provider_files"]
    expected = read(files_df).toArrow()
    monkeypatch.setattr(provider_files, "RECORDS_PER_PART", 7)
    assert_same_table(read(files_df).toArrow(), expected)


def test_flow_values_must_be_64_bit_integers(spark):
    header = ",".join([*(labels[-1] for labels in INVESTOR_LABELS.values()), "날짜"])
    raw_values = (str(-(2**63)), str(2**63), "1.0", "+1", "")
    lines = [
        value + ",0" * 11 + f",{day(n)}" for n, value in enumerate(raw_values, start=1)
    ]
    flows_df = provider_files.daily_flows(
        make_provider_files_df(spark, "flows", "\n".join([header, *lines]))
    )
    assert collect_sorted(flows_df, "date", "kt") == [(dt.date(2023, 1, 1), -(2**63))]
