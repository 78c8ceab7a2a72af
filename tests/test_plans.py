"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from support import tables

from pricefold.operators import cleaning, quality, reports, selection, versions
from pricefold.plans import from_tables as q
from pricefold.plans import merge


def executed_plan(df) -> str:
    """The physical plan as ``explain`` prints it after the query ran (final AQE plan)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def before_the_shuffle(plan: str) -> set[str]:
    """Operators below the only exchange of a final plan."""
    final = plan.split("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange ", final)) == 1
    return set(re.findall(r"[A-Z]\w+", re.split(r"\bExchange .*\n", final)[1]))


@pytest.fixture(scope="module")
def written_master(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("plans") / "master")
    q.master(spark, tables("sf0.001")).write.parquet(location)
    return spark.read.parquet(location)


def test_dedupe_limits_rows_before_the_shuffle(spark):
    raw = q.raw_quotes(spark, tables("sf0.001"))
    plan = executed_plan(cleaning.master_table(raw))
    assert re.search(r"WindowGroupLimit .*\bFinal\b", plan)
    # Unlabelled rows are left out before the shuffle; nothing sorts or holds a split of the input there.
    assert "Exchange hashpartitioning(date" in plan
    assert before_the_shuffle(plan).isdisjoint({"Sort", "WindowGroupLimit", "Window"})
    assert "PushedFilters: [IsNotNull(name_original)]" in plan


def test_keyword_match_compares_no_pairs_of_all_rows(spark, written_master):
    m = written_master
    plan = executed_plan(selection.matched_names(m, q.keywords(spark, tables("sf0.001"))))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_reports_stay_in_the_jvm(spark, written_master):
    m = written_master
    kw = q.keywords(spark, tables("sf0.001"))
    rows = selection.watchlist_rows(m, selection.matched_names(m, kw))
    for df in (reports.yearly_trends(rows), q.search_report_batch(spark, tables("sf0.001")),
               q.display_labels(spark, tables("sf0.001"))):
        plan = executed_plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_catalog_names_read_only_the_name_column(written_master):
    m = written_master
    plan = executed_plan(selection.catalog_names(m))
    assert "ReadSchema: struct<name:string>" in plan


def test_latest_year_filter_is_a_broadcast_semi_join(spark):
    quotes = q.labelled_quotes(spark, tables("sf0.001"))
    plan = executed_plan(selection.latest_year_rows(quotes, selection.latest_year(quotes)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_raw_rows_are_grouped_after_one_shuffle(spark):
    raw = q.raw_quotes(spark, tables("sf0.001"))
    for found in (quality.repeated_deliveries(raw), quality.conflicting_quote_keys(raw)):
        assert "HashAggregate" not in before_the_shuffle(executed_plan(found))


def test_versions_take_one_shuffle(spark):
    raw = q.raw_quotes(spark, tables("sf0.001"))
    assert "Sort" not in before_the_shuffle(executed_plan(versions.quote_versions(raw)))


def test_rows_are_never_dealt_by_commodity_name(spark, written_master):
    conf = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf, "-1")
    try:
        plan = executed_plan(selection.watchlist_rows(written_master, written_master.select("name").distinct()))
    finally:
        spark.conf.unset(conf)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("most", [5, 9_000_000])
def test_master_by_month_takes_one_shuffle_however_large_a_month_is(spark, most):
    raw = q.raw_quotes(spark, tables("sf0.001"))
    merged = merge.reduce_by_month(raw, most)
    assert "Sort" not in before_the_shuffle(executed_plan(merged))
    expected = merge.with_month(cleaning.master_table(raw))
    assert merged.exceptAll(expected).count() == expected.exceptAll(merged).count() == 0
