"""Daily commodity price analytics on Spark: ingest, cleaning, rollups, reports and streams."""
