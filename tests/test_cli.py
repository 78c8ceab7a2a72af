"""The command-line jobs run end to end on small inputs the test writes."""

from __future__ import annotations

from support import tables

from pricefold import cli
from pricefold.plans import from_tables as q
from pricefold.plans.pipelines import staged_path


def test_transform_publish_reports(spark, tmp_path, capsys):
    staged, reports = str(tmp_path / "staged"), str(tmp_path / "reports")
    url, props = q.private_database()
    source = f"{tables('sf0.001')}/price_quotes.parquet"
    assert cli.main(["transform", source, staged, "--format", "parquet"], spark) == 0
    assert cli.main(["transform", source, staged, "--format", "parquet"], spark) == 0
    assert cli.main(["publish", staged, url, "--driver", props["driver"], "--nan-as-null"], spark) == 0
    assert cli.main(["reports", staged_path(staged, "master"), reports,
                     "--keywords", f"{tables('sf0.001')}/watch_keywords.parquet"], spark) == 0
    out = capsys.readouterr().out.splitlines()
    counts = dict(line.split("\t")[:2] for line in out)
    master_rows = q.master(spark, tables("sf0.001")).count()
    assert int(counts["master"]) == master_rows
    assert {"cleaned", "prices_by_date", "metadata", "watchlist", "commodity_catalog"} <= set(counts)


def test_empty_reports_are_written_with_schema(spark, tmp_path):
    from pricefold.plans import pipelines
    from pricefold.sources.files import read_dataset

    m = q.master(spark, tables("sf0.001"))
    nothing = spark.createDataFrame([("no commodity has this in its name",)], "keyword string")
    status = {r.report: (r.n_rows, r.is_empty)
              for r in pipelines.run_reports(spark, m, nothing, str(tmp_path)).collect()}
    assert status["watchlist"] == (0, True)
    assert status["watchlist_summary"] == (1, False)
    assert status["commodity_catalog"][0] > 0
    trends = read_dataset(spark, str(tmp_path / "yearly_trends"))
    assert trends.columns == ["year", "name", "average", "maximum", "minimum"]
    assert read_dataset(spark, str(tmp_path / "watchlist_summary")).first()[0] == ""


def test_partitioned_master_reads_one_year(spark, tmp_path):
    from pyspark.sql import functions as F

    from pricefold.plans import merge

    m = q.master(spark, tables("sf0.001"))
    location = str(tmp_path / "by_year")
    merge.write_master_by_year(m, location)
    merge.write_master_by_year(m, location)
    back = spark.read.parquet(location)
    assert back.count() == m.count()
    one = back.where(F.col("year") == 2020).drop("year")
    want = m.where(F.year("date") == 2020)
    assert one.exceptAll(want).count() == 0 and want.exceptAll(one).count() == 0
    assert back.where(F.col("year").isNull()).count() == m.where(F.col("date").isNull()).count()


def test_stream_master_command(spark, tmp_path):
    from pricefold.operators import cleaning
    from pricefold.plans import merge

    landing = tmp_path / "landing"
    q.raw_quotes(spark, tables("sf0.001")).repartition(3).write.parquet(str(landing))
    master_loc = str(tmp_path / "master")
    args = ["stream-master", str(landing), master_loc, str(tmp_path / "ckpt"),
            "--rollups", str(tmp_path / "rollups")]
    assert cli.main(args, spark) == 0
    assert cli.main(args, spark) == 0
    want = cleaning.master_table(q.raw_quotes(spark, tables("sf0.001")))
    got = merge.read_master(spark, master_loc)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
