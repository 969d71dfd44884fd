"""Check the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from footfall.jobs import get_all_jobs
from footfall.session import configured
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, data_root):
    """Yield a function that returns a job's physical plan with automatic broadcast joins disabled."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield lambda name: get_executed_plan(
            get_all_jobs()[name](spark, f"{data_root}/sf0.001")
        )


def parse_scans(plan: str) -> list[tuple[str, list[str]]]:
    """Return the pushed filters and the columns read by each scan in the plan."""
    matches = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    return [(filters, re.findall(r"(\w+):", schema)) for filters, schema in matches]


@pytest.mark.parametrize(
    ("name", "filters", "columns"),
    [
        ("top_pages_flat", ["In(country"], ["user_id", "url", "country", "created_at"]),
        (
            "top_pages_star",
            ["In(country", "OrEqual(created_at"],
            ["user_id", "page_id", "country", "created_at"],
        ),
        (
            "find_pages_by_prefix",
            ["StringStartsWith(url_text"],
            ["id", "url_hash", "url_text", "created_at"],
        ),
        ("search_terms", ["StringStartsWith(url"], ["user_id", "url"]),
        (
            "filter_valid_orders",
            ["EqualTo(status,paid)"],
            ["id", "user_name", "amount", "status"],
        ),
        ("visitors_by_page", [], ["user_id", "page_id"]),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan, name, filters, columns):
    pushed_filters, read_columns = parse_scans(plan(name))[0]
    assert (
        all(expected in pushed_filters for expected in filters)
        and read_columns == columns
    )


@pytest.mark.parametrize("name", ["top_pages_flat", "top_pages_star"])
def test_top_k_ranking_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "view_details",
        "top_pages_by_country_day",
        "traffic_cube",
        "user_sessions",
        "purchase_funnel",
        "orphan_views",
    ],
)
def test_large_tables_avoid_broadcast_cross_join_single_partition_and_python_udfs(
    plan, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|InPandas|InArrow", plan(name)
    )


def test_views_are_shuffled_once_before_broadcast_joins(spark, data_root):
    plan_text = get_executed_plan(
        get_all_jobs()["view_details"](spark, f"{data_root}/sf0.001")
    )
    assert re.findall("BroadcastHashJoin|rangepartitioning", plan_text) == [
        "BroadcastHashJoin"
    ] * 2 + ["rangepartitioning"]


def test_sessionization_without_hot_keys_uses_one_shuffle(plan):
    assert plan("user_sessions").count("Exchange") == 1


def test_filters_do_not_reparse_amounts(plan):
    assert [
        line
        for line in plan("filter_valid_orders").splitlines()
        if "RLIKE" in line and "Filter" in line
    ] == []
