"""Operators whose alternative plans must agree, and scalar functions against Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import tables

from pricefold.functions import delay_days, title_case
from pricefold.operators import cleaning, prompts, reports, selection
from pricefold.plans import from_tables as q


@pytest.fixture(scope="module")
def master(spark):
    return cleaning.master_table(
        spark.read.parquet(f"{tables('sf0.01')}/price_quotes.parquet")
    ).persist()


@pytest.fixture(scope="module")
def keywords(spark):
    return spark.read.parquet(f"{tables('sf0.01')}/watch_keywords.parquet")


def test_substring_join_equals_comparing_all_pairs(master, keywords):
    names = [r["name"] for r in selection.catalog_names(master).collect()]
    words = {r["keyword"] for r in keywords.collect() if r["keyword"]}
    expected = sorted((k, n) for k in words for n in names if k.lower() in n.lower())
    assert sorted(map(tuple, selection.keyword_pairs(master, keywords).collect())) == expected


def test_repeated_and_case_variant_keywords_change_nothing(spark, master, keywords):
    more = keywords.unionAll(keywords).unionAll(keywords.select(F.upper("keyword").alias("keyword")))
    assert sorted(selection.keyword_match(master, keywords).collect()) == sorted(
        selection.keyword_match(master, more).collect()
    )


def test_title_case_matches_python(spark):
    samples = ["tomato big(hill)", "TOM", " okra", "bitter gourd-local", "x1y", "éCLAIR",
               "a.b,c", "  ", "mango(indian)  "]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = {r.t: r.l for r in df.select("t", title_case("t").alias("l")).collect()}
    assert got == {s: s.title() for s in samples}


def test_delay_days_rounds_down(spark):
    rows = [(dt.date(2024, 1, 1), dt.datetime(2024, 1, 8, 23, 59)),
            (dt.date(2024, 1, 1), dt.datetime(2024, 1, 9, 0, 0)),
            (dt.date(2024, 1, 2), dt.datetime(2024, 1, 1, 12, 0))]
    df = spark.createDataFrame(rows, "d date, t timestamp")
    assert [r[0] for r in df.select(delay_days("d", "t")).collect()] == [7, 8, -1]


def test_budget_prompts_keep_text_verbatim(spark):
    # Made-up form entries, including text that looks like a template field.
    req = spark.createDataFrame(
        [(1, "300"), (2, " 50 "), (3, ""), (4, None), (5, "{commodities}")],
        "request_id long, budget string",
    )
    summary = spark.createDataFrame([("Okra, Tomato",)], "commodities string")
    out = {r.request_id: r for r in prompts.budget_prompts(req, summary, "B={budget};C={commodities}").collect()}
    assert sorted(out) == [1, 2, 5]
    assert out[2].prompt == "B= 50 ;C=Okra, Tomato"
    assert out[5].prompt == "B={commodities};C=Okra, Tomato"


def test_empty_reports_keep_schema(spark, master):
    none = spark.createDataFrame([("zzz-no-such-commodity",)], "keyword string")
    rows = selection.watchlist_rows(master, selection.matched_names(master, none))
    trends = reports.yearly_trends(rows)
    assert trends.count() == 0
    assert trends.columns == ["year", "name", "average", "maximum", "minimum"]
    assert reports.watchlist_summary(selection.matched_names(master, none)).first()[0] == ""


def test_approximate_aggregates_within_their_bounds(spark, master, keywords):
    import math

    from pricefold.operators import approx

    exact = {r.name: r.n for r in master.where(F.col("name").isNotNull()).groupBy("name")
             .agg(F.countDistinct("location").alias("n")).collect()}
    for r in approx.approx_distinct_places(master).collect():
        assert abs(r.places - exact[r.name]) <= 0.05 * exact[r.name], r

    rows = selection.watchlist_rows(master, selection.matched_names(master, keywords))
    values = {}
    for r in rows.where(F.col("date").isNotNull()).select(
            F.year("date").alias("y"), "name", "average").collect():
        if r.average is not None and not math.isnan(r.average):
            values.setdefault((r.y, r.name), []).append(r.average)
    got = {(r.year, r.name): r for r in approx.approx_yearly_price_quantiles(rows).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        for q_, v in ((0.1, got[key].p10), (0.5, got[key].p50), (0.9, got[key].p90)):
            target = math.ceil(q_ * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r_ - target) for r_ in ranks) <= max(0.01 * n, 0), (key, q_)
        assert got[key].p10 <= got[key].p50 <= got[key].p90


def test_budget_prompts_on_logged_requests(spark):
    d = tables("sf0.01")
    summary = q.watchlist_summary(spark, d).first()[0]
    requests = q.table(spark, d, "budget_requests").collect()
    kept = {r.request_id: r.budget for r in requests if r.budget is not None and r.budget != ""}
    rows = q.budget_prompts(spark, d).collect()
    assert {r.request_id for r in rows} == set(kept)
    for r in rows:
        assert r.budget == kept[r.request_id] and r.commodities == summary
        assert r.budget in r.prompt and summary in r.prompt
