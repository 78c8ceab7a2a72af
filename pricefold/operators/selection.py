"""Selections over master: the keyword watchlist, the latest year and name search.

Keyword matching works on the distinct commodity names, never on quote rows:
each name's substrings of the lengths that keywords have are equi-joined with the
keyword table, which neither compares all pairs nor relies on a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.operators.cleaning import with_master
from pricefold.operators.ranking import global_rank
from pricefold.schema import QUOTE_COLUMNS


def usable_keywords(keywords: DataFrame, column: str = "keyword") -> DataFrame:
    """Keyword values that are neither null nor empty, with their lower case."""
    kw = F.col(column)
    return keywords.select(kw.alias("keyword")).where(kw.isNotNull() & (kw != "")).select(
        "keyword", F.lower("keyword").alias("keyword_lower")
    )


def catalog_names(master: DataFrame) -> DataFrame:
    """Distinct non-null commodity names, compared exactly."""
    return master.select("name").where(F.col("name").isNotNull()).distinct()


def contained_pairs(texts: DataFrame, text: str, parts: DataFrame, part: str) -> DataFrame:
    """Each row of ``texts`` beside each row of ``parts`` that its text contains, once.

    A text's substrings of the lengths that parts have are equi-joined with the parts.
    """
    lengths = parts.agg(F.collect_set(F.length(part))).scalar()
    subs = F.expr(
        f"array_distinct(flatten(transform(filter(__lengths, l -> l <= length({text})), "
        f"l -> transform(sequence(1, length({text}) - l + 1), i -> substring({text}, i, l)))))"
    )
    exploded = texts.withColumn("__lengths", lengths).withColumn(part, F.explode(subs)).drop("__lengths")
    return exploded.join(parts, part)


def keyword_pairs(master: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every distinct (keyword, name) pair where the name contains the keyword, ignoring case.

    Keywords are literal substrings: no wildcards, no trimming.  Keywords that
    differ in case or spaces stay separate rows.
    """
    names = catalog_names(master).withColumn("name_lower", F.lower("name"))
    pairs = contained_pairs(names, "name_lower", usable_keywords(keywords).distinct(), "keyword_lower")
    return pairs.select("keyword", "name").distinct()


def matched_names(master: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct commodity names containing any keyword, ignoring case (no rank)."""
    return keyword_pairs(master, keywords).select("name").distinct()


def keyword_match(master: DataFrame, keywords: DataFrame) -> DataFrame:
    """Watchlist names with their rank in code-point order (``name, rank``)."""
    return global_rank(matched_names(master, keywords), [F.col("name").asc()]).select(
        "name", "rank"
    )


def on_watchlist(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of any table whose ``name`` equals a watchlist name exactly, each once.

    Reports that group by name are best cut down after the grouping, when few rows
    are left to join.  The names, a part of the market's vocabulary, go to every task:
    dealt by name, the rows of the commonest commodity would all meet in one.
    """
    return rows.join(F.broadcast(names.select("name")), "name", "left_semi")


def watchlist_rows(master: DataFrame, names: DataFrame) -> DataFrame:
    """Master rows whose name equals a watchlist name exactly.

    A left semi join keeps each master row once.
    """
    return on_watchlist(master, names).select(*QUOTE_COLUMNS)


def latest_year(master: DataFrame) -> DataFrame:
    """One row: the greatest calendar year among non-null dates (null if none)."""
    return master.agg(F.year(F.max("date")).alias("latest_year"))


def latest_year_rows(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows dated in the single year of ``latest`` (a one-row global aggregate).

    ``latest`` has exactly one row by construction, so broadcasting it is
    bounded; a null year matches nothing.
    """
    return rows.join(
        F.broadcast(latest), F.year(rows["date"]) == latest["latest_year"], "left_semi"
    )


def commodity_lookup(master: DataFrame, term: str | None) -> DataFrame:
    """All master rows whose name equals ``term`` ignoring case; nothing is trimmed.

    An empty or missing term means no search was made and gives no rows.
    """
    if not term:
        return master.where(F.lit(False))
    return master.where(F.lower(F.col("name")) == F.lower(F.lit(term)))


def unnamed_quotes(master: DataFrame) -> DataFrame:
    """Master rows with a label but no commodity name, which reports leave out."""
    return master.where(F.col("name").isNull())


# Equivalent SQL (DuckDB dialect, over ``price_quotes`` and ``watch_keywords``
# views) of the watchlist selections.

WATCH_CTES = """,
kw AS (SELECT DISTINCT lower(keyword) AS k FROM watch_keywords
       WHERE keyword IS NOT NULL AND keyword <> ''),
names AS (SELECT DISTINCT name FROM master WHERE name IS NOT NULL),
watch AS (SELECT name FROM names
          WHERE EXISTS (SELECT 1 FROM kw WHERE contains(lower(names.name), kw.k))),
watch_rows AS (SELECT * FROM master WHERE name IN (SELECT name FROM watch)),
latest AS (SELECT max(year(date)) AS y FROM master),
latest_rows AS (SELECT * FROM watch_rows WHERE year(date) = (SELECT y FROM latest))
"""


def with_watchlist(body: str) -> str:
    """Prefix equivalent SQL with master, the watchlist and its row sets."""
    return with_master(WATCH_CTES + body)


KEYWORD_MATCH_SQL = with_watchlist("""
SELECT name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank FROM watch
""")

KEYWORD_PAIRS_SQL = with_watchlist("""
SELECT DISTINCT w.keyword, n.name
FROM (SELECT DISTINCT keyword FROM watch_keywords WHERE keyword IS NOT NULL AND keyword <> '') w
JOIN names n ON contains(lower(n.name), lower(w.keyword))
""")

WATCHLIST_ROWS_SQL = with_watchlist("SELECT * FROM watch_rows")

LATEST_YEAR_SQL = with_master("""
SELECT CAST(max(year(date)) AS INTEGER) AS latest_year FROM master
""")

LATEST_YEAR_ROWS_SQL = with_watchlist("SELECT * FROM latest_rows")

COMMODITY_LOOKUP_SQL = with_master("""
SELECT * FROM master WHERE lower(name) = lower('Tomato')
""")

UNNAMED_QUOTES_SQL = with_master("SELECT * FROM master WHERE name IS NULL")
