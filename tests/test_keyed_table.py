"""Tests for keyed tables: upserts, incremental partition rewrites and failure recovery."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barloom.schemas import BAR_KEY, DATE, LONG, TEXT, schema_of
from barloom.sources.keyed_table import KeyedTable, TableSpec
from barloom.sources.published import VersionedFolder, Version
from tests.builders import day, make_df, collect_sorted
from tests.event_log import measured
from tests.failures import fail_before_publish

SCHEMA = schema_of(code=TEXT, date=DATE, close=LONG)
SPEC = TableSpec("bars", SCHEMA, BAR_KEY, "date", revision="id")
JANUARY = day(10)
FEBRUARY = day(40)
MARCH = day(70)
STORED_ROWS = [("007", JANUARY, 1), ("007", FEBRUARY, 2), ("007", MARCH, 3)]


@pytest.fixture(params=[None, 2], ids=["plain", "bucketed"])
def table(spark, tmp_path, request):
    seeded_table = KeyedTable(spark, str(tmp_path), SPEC, buckets=request.param)
    seeded_table.replace(make_df(spark, STORED_ROWS, SPEC.schema))
    return seeded_table


def make_bars_df(table, *rows):
    return make_df(table.spark, rows, SPEC.schema)


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(table):
    before_df = table.read()
    updated_row = ("007", FEBRUARY, None)
    new_row = ("7", FEBRUARY, 9)
    change = table.upsert(make_bars_df(table, updated_row, new_row))
    assert (
        collect_sorted(before_df),
        collect_sorted(change.replaced, *SCHEMA.names),
    ) == (STORED_ROWS, [updated_row])
    assert collect_sorted(change.after) == [
        STORED_ROWS[0],
        updated_row,
        STORED_ROWS[2],
        new_row,
    ]
    assert len(set(before_df.inputFiles()) - set(change.after.inputFiles())) == 1
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("newer_only", [False, True])
def test_single_date_upsert_scans_once_and_preserves_other_dates(
    table, monkeypatch, newer_only
):
    month_rows = [(code, day(n), 1) for code in "AB" for n in range(1, 29)]
    table.replace(make_bars_df(table, *month_rows))
    other_files = table.read_dates([day(4), day(6)]).inputFiles()
    writes = []

    def spy_save(df, *args, original_save=table._save):
        writes.append((df._jdf.queryExecution().executedPlan().toString(), df.count()))
        original_save(df, *args)

    monkeypatch.setattr(table, "_save", spy_save)
    table.upsert(make_bars_df(table, ("A", day(5), 2)), newer_only)
    ((plan, rows_written),) = writes
    assert (plan.count("FileScan"), "rangepartitioning" in plan, rows_written) == (
        1,
        False,
        2,
    )
    assert table.read_dates([day(4), day(6)]).inputFiles() == other_files
    assert collect_sorted(table.read()) == [
        *month_rows[:4],
        ("A", day(5), 2),
        *month_rows[5:],
    ]


def test_random_writes_match_dict_reference_model(spark, tmp_path):
    rng, expected = random.Random(3), {}
    for step in range(16):
        table = KeyedTable(spark, str(tmp_path), SPEC)
        dates = [day(n) for n in rng.sample(range(22, 42), rng.choice([1, 3, 16]))]
        rows = {(rng.choice("AB"), date): step for date in dates}
        batch = make_bars_df(table, *((*key, close) for key, close in rows.items()))
        if step % 4 == 0:
            table.upsert(batch)
            expected |= rows
        elif step % 4 == 1:
            table.insert(batch)
            expected = rows | expected
        elif step % 4 == 2:
            table.upsert(batch, delete_where=F.lit(True))
            expected = {
                key: close for key, close in expected.items() if key not in rows
            }
        else:
            dates.append(max(date for _, date in expected))
            table.replace_dates(batch, set(dates))
            expected = {
                key: close for key, close in expected.items() if key[1] not in dates
            } | rows
        assert collect_sorted(table.read()) == sorted(
            (*key, close) for key, close in expected.items()
        )


def test_current_returns_latest_published_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version_number in range(1, 20):
        folder.publish(Version(version_number))
        assert folder.current().number == version_number


def test_older_revision_never_overwrites_newer(table):
    for close, revision, expected in ((10, 5, 10), (11, 4, 10), (12, 5, 12)):
        batch = make_df(
            table.spark, [("007", MARCH, close, revision)], SPEC.stored_schema
        )
        table.upsert(batch, newer_only=True)
        assert collect_sorted(table.read_dates([MARCH]), "close") == [(expected,)]


def test_upsert_deletes_keys_matching_delete_predicate(table):
    batch = make_bars_df(table, ("007", MARCH, 0), ("007", JANUARY, None))
    table.upsert(batch, delete_where=F.col("close") == 0)
    assert collect_sorted(table.read()) == [("007", JANUARY, None), STORED_ROWS[1]]
    assert table.latest_date() == FEBRUARY


def test_insert_preserves_existing_rows_and_unaffected_files(table):
    batch = make_bars_df(table, ("007", JANUARY, 9), ("007", MARCH, 9), ("8", MARCH, 9))
    unaffected_files = set(table.read_dates([JANUARY, FEBRUARY]).inputFiles())
    assert collect_sorted(table.insert(batch).loaded, "code") == [("8",)]
    files = set(table.read().inputFiles())
    assert table.insert(batch).loaded.isEmpty()
    assert collect_sorted(table.read()) == [*STORED_ROWS, ("8", MARCH, 9)]
    assert unaffected_files < files == set(table.read().inputFiles())


def test_insert_shuffles_once_to_validate_and_once_to_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "store"), SPEC)
    table.replace(make_bars_df(table, *STORED_ROWS))
    rows = [(f"N{i}", MARCH, i) for i in range(5_000)]
    with measured(spark, tmp_path) as metrics:
        table.insert(make_bars_df(table, *rows))
    assert metrics["rows_shuffled"] < 2.1 * len(rows)
    assert collect_sorted(table.read()) == sorted([*STORED_ROWS, *rows])


@pytest.mark.parametrize("codes", [[None], ["8", "8"], ["007", "007"]])
def test_insert_rejects_null_and_duplicate_keys_even_if_already_stored(table, codes):
    with pytest.raises(ValueError, match="null or repeated key"):
        table.insert(make_bars_df(table, *((code, MARCH, 9) for code in codes)))
    assert table.insert(make_bars_df(table)).loaded.isEmpty()
    assert collect_sorted(table.read()) == STORED_ROWS


def test_repeated_inserts_do_not_accumulate_small_files(table):
    for code in "6789":
        table.insert(make_bars_df(table, (code, MARCH, 9)))
    assert len(table.read_dates([MARCH]).inputFiles()) == (table.version().buckets or 1)
    assert collect_sorted(table.read()) == [
        *STORED_ROWS,
        *((code, MARCH, 9) for code in "6789"),
    ]


def test_replace_between_clears_dates_missing_from_batch(table):
    table.replace_between(
        make_bars_df(table, ("8", day(41), 9), ("8", JANUARY, 9)), start=day(41)
    )
    assert collect_sorted(table.read()) == [*STORED_ROWS[:2], ("8", day(41), 9)]
    table.replace_between(make_bars_df(table), JANUARY, FEBRUARY)
    assert collect_sorted(table.read()) == [("8", day(41), 9)]


def test_read_dates_prunes_partitions(table):
    range_df = table.read_dates([day(n) for n in range(32, 60)])
    assert (collect_sorted(range_df), len(range_df.inputFiles())) == (
        [STORED_ROWS[1]],
        1,
    )


def test_failed_write_is_not_visible_and_can_be_retried(table):
    batch = make_bars_df(table, ("8", JANUARY, 9), ("8", day(100), 9))
    with fail_before_publish("bars"):
        table.upsert(batch)
    assert (collect_sorted(table.read()), table.latest_date()) == (STORED_ROWS, MARCH)
    assert len(table.unused_folders()) == 2
    assert table.upsert(batch).after.count() == 5


@pytest.mark.parametrize("other_code", ["8", None])
def test_upsert_rejects_duplicate_or_null_keys(table, other_code):
    with pytest.raises(ValueError, match="null or repeated key"):
        table.upsert(make_bars_df(table, ("8", MARCH, 1), (other_code, MARCH, 2)))


def test_publish_rejects_concurrent_writer(table):
    current_version = table.folder.current()
    with pytest.raises(RuntimeError, match="another writer"):
        table.folder.publish(replace(current_version, partitions={}))
    assert collect_sorted(table.read()) == STORED_ROWS


def test_create_initializes_empty_table_with_schema_and_preserves_existing_data(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SPEC)
    assert not table.exists()
    table.create()
    assert table.exists()
    assert (table.read().schema, table.read().count(), table.latest_date()) == (
        SCHEMA,
        0,
        None,
    )
    table.upsert(make_bars_df(table, *STORED_ROWS).select("close", "date", "code"))
    table.create()
    assert collect_sorted(table.read()) == STORED_ROWS


def test_read_raises_on_schema_mismatch(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SPEC).create()
    with pytest.raises(ValueError, match="id:bigint"):
        KeyedTable(spark, str(tmp_path), replace(SPEC, revision=None)).read()
