import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandlake.operators.classify import abc_by_key, class_table
from demandlake.plans.classification import classify_demand
from demandlake.plans.oracle_sql import DEMAND_CLASSES_SQL
from demandlake.sources import sales
from demandlake.sources.sales import current_sales_rows

from table_checks import assert_same_rows


def _monthly(spark, series):
    rows = []
    for key, values in series.items():
        for month, q in values:
            rows.append((key, dt.date(2024, month, 1), float(q)))
    return spark.createDataFrame(rows, "k string, month date, q double")


def test_abc_inclusive_bounds(spark):
    totals = spark.createDataFrame([("a", 50.0), ("b", 30.0), ("c", 15.0), ("d", 5.0)], "k string, q double")
    got = {r.k: r.abc for r in abc_by_key(totals, ["k"]).collect()}
    assert got == {"a": "A", "b": "A", "c": "B", "d": "C"}


def test_abc_leader_above_cut_is_not_a(spark):
    totals = spark.createDataFrame([("a", 90.0), ("b", 10.0)], "k string, q double")
    got = {r.k: r.abc for r in abc_by_key(totals, ["k"]).collect()}
    assert got == {"a": "B", "b": "C"}


def test_abc_ties_by_key_and_nonpositive_total(spark):
    totals = spark.createDataFrame([("b", 10.0), ("a", 10.0), ("c", 0.0)], "k string, q double")
    got = {r.k: r.abc for r in abc_by_key(totals, ["k"]).collect()}
    assert got == {"a": "A", "b": "C", "c": "C"}
    neg = spark.createDataFrame([("a", -5.0), ("b", 2.0)], "k string, q double")
    assert {r.abc for r in abc_by_key(neg, ["k"]).collect()} == {"C"}


def test_running_share_independent_of_range_count(spark):
    rows = [(f"k{i:03d}", float(i % 7)) for i in range(200)]
    totals = spark.createDataFrame(rows, "k string, q double")
    from demandlake.operators.cumulative import running_share
    a = {r.k: r.cumq for r in running_share(totals, "q", ["k"]).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.k: r.cumq for r in running_share(totals, "q", ["k"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum, expect = 0.0, {}
    for k, q in ordered:
        cum += q
        expect[k] = cum
    assert a == pytest.approx(expect) and b == pytest.approx(expect)


@pytest.mark.parametrize("values,adi,cv,xyz,sbc", [
    ([(1, 10), (2, 10), (3, 10), (4, 10)], 0.75, 0.0, "X", "Smooth"),
    ([(1, 1), (2, 1), (3, 1), (4, 37)], 0.75, 1.8, "Z", "Erratic"),
    ([(1, 10), (7, 10)], 3.0, 0.0, "X", "Intermittent"),
    ([(1, 5), (7, 15)], 3.0, 0.7071068, "Y", "Lumpy"),
    ([(3, 4)], 0.0, 0.0, "X", "Smooth"),
])
def test_patterns(spark, values, adi, cv, xyz, sbc):
    r = class_table(_monthly(spark, {"s": values}), ["k"]).collect()[0]
    assert r.adi == pytest.approx(adi) and r.cv == pytest.approx(cv, abs=1e-6)
    assert (r.xyz, r.sbc) == (xyz, sbc)


def test_profile_quantiles_and_all_zero_series(spark):
    rows = class_table(_monthly(spark, {"s": [(1, 1), (2, 2), (3, 3), (4, 4)], "z": [(1, 0), (2, 0)]}), ["k"]).collect()
    assert [r.k for r in rows] == ["s"]
    r = rows[0]
    assert (r.q25, r.q50, r.slen, r.n) == (1.75, 2.5, 3, 4)
    assert r.sigma == pytest.approx(1.290994, abs=1e-6)


def test_current_rows_restatement_and_repeats(spark):
    # Made-up feed: July delivered, then restated; one batch appended twice.
    schema = "material string, customer string, plant string, salesorg string, calday date, sls_qt_so double, src_file string"
    d = dt.date
    rows = [
        ("1", "2", "P", "S", d(2023, 7, 3), 5.0, "sales_day_202307.csv"),
        ("1", "2", "P", "S", d(2023, 7, 3), 6.0, "sales_day_202307_r1.csv"),
        ("1", "2", "P", "S", d(2023, 7, 30), 1.0, "sales_day_202308.csv"),
        ("1", "2", "P", "S", d(2023, 7, 30), 2.0, "sales_day_202308_r1.csv"),
        ("1", "2", "P", "S", d(2023, 8, 1), 7.0, "sales_day_202308.csv"),
        ("1", "2", "P", "S", d(2023, 8, 1), 7.0, "sales_day_202308.csv"),
    ]
    got = current_sales_rows(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.calday.month, r.sls_qt_so) for r in got) == [(7, 2.0), (7, 6.0), (8, 7.0)]


def test_rows_that_differ_in_the_sign_of_a_zero_are_repeats(spark):
    # Made-up feed.
    schema = "material string, calday date, sls_qt_so double, src_file string"
    rows = [(m, dt.date(2023, 7, 3), q, "sales_day_202307.csv") for m, q in
            [("1", -0.0), ("1", 0.0), ("2", -0.0), ("3", None), ("3", None), ("3", 1.0)]]
    got = current_sales_rows(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.material, str(r.sls_qt_so)) for r in got) == [("1", "0.0"), ("2", "0.0"), ("3", "1.0"), ("3", "None")]


def test_rows_of_one_task_do_not_grow_with_the_feed(spark, monkeypatch):
    monkeypatch.setattr(sales, "ROWS_IN_TASK", 100)
    # Made-up feed.
    rows = [(str(i), dt.date(2023, 7, 1 + i % 28), 1.0, "sales_day_202307.csv") for i in range(4000)]
    daily = spark.createDataFrame(rows, "material string, calday date, sls_qt_so double, src_file string")
    got = [r["count"] for r in current_sales_rows(daily).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(got) == 4000 and max(got) < 200


def test_classify_demand_matches_reference_sql(spark, sf001):
    assert_same_rows(classify_demand(spark, sf001), DEMAND_CLASSES_SQL, sf001)


def test_classify_demand_on_odd_rows(spark, odd):
    df = classify_demand(spark, odd)
    assert_same_rows(df, DEMAND_CLASSES_SQL, odd)
    keys = df.groupBy("material", "soldto", "plant", "salesorg").count().where(F.col("count") > 1)
    assert keys.count() == 0
