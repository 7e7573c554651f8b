import os
import tempfile

from pyspark.sql import functions as F

from demandlake.plans.ingestion import ingest_daily_sales, write_partitioned


def test_partitioned_write_round_trips_and_replaces_only_its_months(spark, sf001):
    rows = ingest_daily_sales(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "daily")
    write_partitioned(rows, path, "calmonth")
    back = spark.read.schema(rows.schema).parquet(path)
    assert back.count() == rows.count()
    assert sorted(back.columns) == sorted(rows.columns)
    months = sorted(r[0] for r in back.select("calmonth").distinct().collect())
    assert months == sorted(r[0] for r in rows.select("calmonth").distinct().collect())
    # Rewriting one month with a subset of its rows replaces that month only.
    first = months[0]
    some = rows.where(F.col("calmonth") == first).limit(3)
    write_partitioned(some, path, "calmonth")
    again = spark.read.schema(rows.schema).parquet(path)
    assert again.where(F.col("calmonth") == first).count() == 3
    assert again.where(F.col("calmonth") != first).count() == rows.where(F.col("calmonth") != first).count()
