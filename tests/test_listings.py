"""Test listing history and trading-day gap detection against hand-computed values."""

from barloom.operators import listings, quality
from barloom.schemas import INPUT_TABLES
from tests.builders import day, make_df, make_ticker_df, collect_sorted, values


def make_snapshots_df(spark, *entries):
    rows = [
        (listing_id, day(n), code, "KOSPI", None, sector, None)
        for listing_id, (n, code, sector) in enumerate(entries)
    ]
    return make_df(spark, rows, INPUT_TABLES["listings"])


def test_validity_period_ends_on_change_or_absence_from_snapshot(spark):
    unchanged = (1, "A", None), (2, "A", "typo"), (2, "A", None)
    snapshots_df = make_snapshots_df(
        spark, *unchanged, (3, "A", "x"), (5, "B", "x"), (9, "A", "x")
    )
    assert collect_sorted(
        listings.build_listing_history(snapshots_df),
        "code",
        "valid_from",
        "valid_to",
        "ended_by",
    ) == [
        ("A", day(1), day(3), "changed"),
        ("A", day(3), day(5), "delisted"),
        ("A", day(9), None, None),
        ("B", day(5), day(9), "delisted"),
    ]


def test_sector_as_of_uses_latest_snapshot_on_or_before_date(spark):
    snapshots_df = make_snapshots_df(
        spark, (2, "A", "typo"), (2, "A", "steel"), (4, "A", None), (1, "B", "food")
    )
    labelled_df = listings.with_sector_as_of(
        make_ticker_df(spark, "A", net=[0] * 5), snapshots_df
    )
    assert values(labelled_df, "sector") == [
        "unknown",
        "steel",
        "steel",
        "unknown",
        "unknown",
    ]


def test_numeric_codes_consist_of_ascii_digits_only(spark):
    codes = "000020", "00002K", "", "20 ", "20\n", "２０"
    snapshots_df = make_snapshots_df(
        spark, (1, "delisted", None), *((2, code, None) for code in codes)
    )
    assert collect_sorted(listings.numeric_universe(snapshots_df), "code") == [
        ("000020",)
    ]


def test_gaps_count_trading_days_up_to_last_update(spark):
    days_by_code = {
        "full": (1, 2, 5, 6, 9),
        "holes": (1, 6),
        "late": (6, 9),
        "left": (1, 2),
    }
    bars = [
        (code, day(n))
        for code, day_numbers in days_by_code.items()
        for n in day_numbers
    ]
    updates = [("holes", day(30)), ("left", day(8))]
    gaps_df = quality.find_missing_date_ranges(
        make_df(spark, bars, "code string, date date"),
        make_df(spark, updates, "code string, last_update date"),
    )
    assert collect_sorted(gaps_df) == [
        ("holes", day(2), day(5), 2, False),
        ("holes", day(9), day(9), 1, True),
        ("left", day(5), day(6), 2, True),
    ]
