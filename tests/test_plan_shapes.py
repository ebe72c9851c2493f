"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from barloom.plans import indicators, rules
from barloom.plans.catalog import QUERIES

SINGLE_SHUFFLE_QUERIES = [
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ == indicators.__name__
    ),
    *(name for name, query in QUERIES.items() if query.__module__ == rules.__name__),
    "flow_leader_history",
    "flow_return_model",
    "custom_group_stat",
    "first_last_bars",
]
CROSS_TICKER_QUERIES = ["reversal_hit_rates", "rule_comparison"]
JOIN_QUERIES = [
    "cumulative_flow_panel",
    "market_buy_power",
    "market_snapshot",
    "market_breadth",
    "buy_power_follow_through",
    "reconcile_flow_sources",
]


@pytest.fixture(scope="module")
def plan_of(spark, awkward):
    """Return a physical plan getter, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1_000)

    def get_plan(name: str) -> str:
        return (
            QUERIES[name](session, awkward)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    return get_plan


@pytest.mark.parametrize(
    "name",
    [name for name in SINGLE_SHUFFLE_QUERIES if name not in CROSS_TICKER_QUERIES],
)
def test_per_ticker_queries_shuffle_once_without_unexpected_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert re.findall(r"Exchange (\w+\(?\w*)", plan) == ["hashpartitioning(code"]
    assert bool(re.search("Python|InArrow|InPandas", plan)) == (
        name in ("custom_indicator", "custom_group_stat")
    )


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_joins_do_not_force_broadcast_of_large_tables(plan_of, name):
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "compare_indices",
        "index_fit_points",
        "ticker_index_beta",
        "watchlist_corr_matrix",
    ],
)
def test_pairwise_queries_use_equi_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plan_of(name))


def test_flow_panel_prunes_columns_and_pushes_down_date_filters(plan_of):
    plan = plan_of("cumulative_flow_panel")
    assert (
        plan.count("GreaterThan(date,2023-04-10), LessThanOrEqual(date,2023-08-10)")
        == 2
    )
    assert "struct<code:string,date:date,close:bigint>" in plan
    assert (
        "struct<code:string,date:date,ts:bigint,sm:bigint,yk:bigint,fr:bigint>" in plan
    )


def test_daily_ranking_applies_group_limit_before_date_shuffle(plan_of):
    plan = plan_of("disparity_ranking")
    assert re.search(r"Exchange hashpartitioning\(date.*\n.*WindowGroupLimit", plan)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("scrape_quote_history", "html"),
        ("read_flow_files", "body"),
        ("read_listing_files", "body"),
        ("bar_file_rejects", "body"),
    ],
)
def test_documents_are_scanned_and_parsed_once(plan_of, name, text):
    plan = plan_of(name)
    assert plan.count(f"regexp_replace({text}#") == plan.count("FileScan") == 1
