"""Tests for fresh, resent and late deliveries of low- and high-volume tickers. All data is synthetic."""

import random

import pytest

from barloom.operators import feed, skew
from tests.builders import day, make_df, collect_sorted
from tests.event_log import measured

DELIVERY_SCHEMA = "feed_id long, code string, date date"
PROGRESS_SCHEMA = "code string, last_date date, last_feed_id long"


def generate_out_of_order_feed(row_count: int, codes: list[str]) -> list[tuple]:
    """Generate deliveries whose dates increase with the feed ID but are often slightly out of order."""
    rng = random.Random(0)
    return [
        (n, rng.choice(codes), day(n // 40 + rng.randint(0, 3)))
        for n in range(row_count)
    ]


def reference_classification(
    deliveries: list[tuple], progress: list[tuple]
) -> set[tuple]:
    """Classify deliveries. A row with a null code or date is fresh; one with a null ID has no predecessors."""
    watermarks = {code: watermark for code, *watermark in progress}
    classified = set()
    for feed_id, code, date in deliveries:
        if code is None or date is None:
            classified.add((feed_id, code, date, "fresh"))
            continue
        last_date, last_id = watermarks.get(code, (None, None))
        if last_id is not None and (feed_id is None or feed_id <= last_id):
            continue
        ticker_rows = (
            row
            for row in deliveries
            if row[1] == code and None not in (feed_id, row[0])
        )
        prior_dates = [
            last_date,
            *(
                other_date
                for other_id, _, other_date in ticker_rows
                if other_id < feed_id
            ),
        ]
        max_date = max(filter(None, prior_dates), default=None)
        status = (
            "fresh"
            if not max_date or date > max_date
            else "resent" if date == max_date else "late"
        )
        classified.add((feed_id, code, date, status))
    return classified


@pytest.mark.parametrize(
    ("busy_rows", "broadcast_rows"),
    [(10_000, 10_000), (150, 10_000), (0, 10_000), (150, -1)],
)
def test_classification_matches_reference_with_and_without_skew_handling(
    spark, monkeypatch, busy_rows, broadcast_rows
):
    monkeypatch.setattr(feed, "BUSY_ROWS", busy_rows, raising=False)
    monkeypatch.setattr(feed, "BUSY_SHARE", 1, raising=False)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows = generate_out_of_order_feed(800, ["hot"] * 4 + ["A", "B", "C", "A "])
    rows += rows[::7] + [(n, code, day(30)) for n, code, _ in rows[700:720]]
    rows += [(None, code, day(n)) for code in ("hot", "B", "C") for n in (1, 1, 99)]
    rows += [
        (900, None, day(9)),
        (901, None, day(1)),
        (902, "hot", None),
        (None, "D", None),
    ] * 2
    progress = [
        ("hot", day(8), 200),
        ("A", day(12), 300),
        ("B", day(2), -1),
        ("gone", day(1), 1),
    ]
    result_df = feed.classify_arrivals(
        make_df(spark, rows, DELIVERY_SCHEMA), make_df(spark, progress, PROGRESS_SCHEMA)
    )
    assert sorted(collect_sorted(result_df), key=repr) == sorted(
        reference_classification(rows, progress), key=repr
    )


def test_empty_batch_has_no_arrivals(spark):
    progress_df = make_df(spark, [("A", day(1), 1)], PROGRESS_SCHEMA)
    assert feed.classify_arrivals(
        make_df(spark, [], DELIVERY_SCHEMA), progress_df
    ).isEmpty()


def test_low_volume_tickers_are_shuffled_once(spark, tmp_path):
    rows = generate_out_of_order_feed(20_000, [f"{n:06}" for n in range(200)])
    deliveries_df = make_df(spark, rows, DELIVERY_SCHEMA)
    progress_df = make_df(spark, [], PROGRESS_SCHEMA)
    with measured(spark, tmp_path) as metrics:
        assert len(feed.classify_arrivals(deliveries_df, progress_df).collect()) == len(
            rows
        )
    assert metrics["rows_shuffled"] < 1.1 * len(rows)


def test_skewed_ticker_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = generate_out_of_order_feed(
        20_000, ["hot"] * 200 + [f"{n:06}" for n in range(200)]
    )
    deliveries_df = make_df(session, rows, DELIVERY_SCHEMA)
    progress_df = make_df(session, [], PROGRESS_SCHEMA)
    with measured(session, tmp_path) as metrics:
        feed.classify_arrivals(deliveries_df, progress_df).collect()
    assert metrics["largest_task"] < 0.25 * len(rows)
