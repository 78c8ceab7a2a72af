"""Recipe prompts built from budget requests and the watchlist.

Every kept request gets a prompt holding its budget text exactly as typed
and the watchlist summary string; prices never enter the prompt.  The
summary is a one-row global aggregate attached as a scalar subquery, so the
request table is never joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions import fill_template

DEFAULT_PROMPT_TEMPLATE = "Budget: {budget}. On sale: {commodities}. What can I cook?"


def budget_prompts(requests: DataFrame, summary: DataFrame,
                   template: str = DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """One prompt per request whose budget is neither null nor empty.

    ``template`` may use ``{budget}`` and ``{commodities}``; both are inserted
    verbatim, untrimmed and unparsed.
    """
    commodities = summary.select("commodities").scalar()
    kept = requests.where(F.col("budget").isNotNull() & (F.col("budget") != ""))
    return kept.select(
        "request_id", "budget", commodities.alias("commodities")
    ).withColumn(
        "prompt",
        fill_template(template, budget=F.col("budget"), commodities=F.col("commodities")),
    )


def budget_rejects(requests: DataFrame) -> DataFrame:
    """Requests refused for a missing (null) or empty budget, with the reason."""
    reason = (
        F.when(F.col("budget").isNull(), F.lit("missing"))
        .when(F.col("budget") == "", F.lit("empty"))
    )
    return requests.select("request_id", "requested_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Equivalent SQL (DuckDB dialect, over a ``budget_requests`` view).

BUDGET_REJECTS_SQL = """
SELECT request_id, requested_at, CASE WHEN budget IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM budget_requests WHERE budget IS NULL OR budget = ''
"""
