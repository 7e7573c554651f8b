"""Physical-plan checks: native jobs stay in the JVM, filters and projections reach the scan."""

import pytest

from demandlake.plans import aggregates, classification, ingestion, panels, queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    classification.classify_demand, panels.backtest_moving_average, panels.forecast_simple_models,
     aggregates.nested_rollup, aggregates.crossed_rollup,
    queries.source_reconciliation, queries.customer_demand,
])
def test_native_jobs_have_no_python_nodes(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(queries.stock_query(spark, sf001))
    assert "PushedFilters: [IsNotNull(material), IsNotNull(plant), EqualTo(material,000000000005000001)" in plan
    assert "ReadSchema: struct<material:string,plant:string,calday:date,end_q:double,receipt_q:double," in plan


def test_global_running_share_is_range_partitioned(spark, sf001):
    plan = _plan(classification.classify_demand(spark, sf001))
    # The running share is summed inside each range of the sort order (a window partitioned by the
    # range id); the only single-partition step orders the per-range totals, one row per range.
    assert "hashpartitioning(_range" in plan
    assert plan.count("Exchange SinglePartition") == 1
    lines = plan.splitlines()
    single = next(i for i, line in enumerate(lines) if "Exchange SinglePartition" in line)
    assert any("HashAggregate(keys=[_range" in line for line in lines[single:single + 4])


def test_label_filter_is_case_sensitive_and_null_safe(spark):
    from demandlake.operators.relational import label_filter
    df = spark.createDataFrame([("Elvy Soap",), ("elvy soap",), (None,), ("Calmo Cream",)], "t string")
    keep = {r.t for r in df.where(label_filter({"t": "Soap"})).collect()}
    assert keep == {"Elvy Soap"}
    drop = {r.t for r in df.where(label_filter(not_like={"t": "Soap"})).collect()}
    assert drop == {"elvy soap", None, "Calmo Cream"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_level_sales_label_patterns_match_a_filtered_master(spark, folder):
    import os
    from pyspark.sql import functions as F
    from table_checks import data_root
    from demandlake.sources.tables import Tables
    d = os.path.join(data_root(), folder)
    got = aggregates.level_sales(spark, d, level="prdh2_tmd", like={"prdh2_tmd": "Soap|Cream"},
                                 not_like={"prdh2_tmd": "^Calmo"})
    full = aggregates.level_sales(spark, d, level="prdh2_tmd")
    want = full.where(F.col("label").rlike("Soap|Cream") & ~F.col("label").rlike("^Calmo"))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
    assert Tables(spark, d).materials.where(F.col("prdh2_tmd").rlike("Soap|Cream")).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pca_loadings_match_a_dense_eigendecomposition(spark, folder):
    import os
    import numpy as np
    from table_checks import data_root
    from demandlake.plans.features import NUMERIC, pca_loadings
    from demandlake.sources.tables import Tables
    d = os.path.join(data_root(), folder)
    got = pca_loadings(spark, d).toPandas()
    m = Tables(spark, d).materials.select(*NUMERIC, "base_uom", "matl_type").toPandas().dropna(subset=NUMERIC)
    cols = {c: m[c].astype(float) for c in NUMERIC}
    for cat in ("base_uom", "matl_type"):
        for v in sorted(m[cat].dropna().unique()):
            cols[f"{cat}_{v}"] = (m[cat] == v).astype(float)
    names = [c for c in cols if cols[c].std(ddof=1) > 0]
    X = np.column_stack([(cols[c] - cols[c].mean()) / cols[c].std(ddof=1) for c in names])
    vals, vecs = np.linalg.eigh(np.cov(X, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    assert sorted(set(got["variable"])) <= sorted(names)
    # A component is defined only up to its eigenspace: one-hot columns of a
    # category sum to one, so zero (or repeated) eigenvalues leave a basis of
    # free choice. Compare the components whose eigenvalue stands alone.
    gaps = np.abs(vals[:, None] - vals[None, :]) + np.eye(len(vals))
    alone = [k for k in range(len(vals)) if vals[k] > 1e-9 and gaps[k].min() > 1e-6]
    assert len(alone) >= len(vals) - len(["base_uom", "matl_type"]) - 1
    for k in alone:
        v = vecs[:, k]
        v = -v if v[np.abs(v).argmax()] < 0 else v
        top = sorted(range(len(v)), key=lambda i: (-v[i], names[i]))[:5]
        rows = got[got["component"] == k + 1].sort_values("rank")
        assert list(rows["variable"]) == [names[i] for i in top]
        assert np.allclose(rows["loading"].to_numpy(), v[top], atol=1e-6)


def test_grouped_fits_read_an_explicit_count_bucket_exchange(spark, sf0001):
    from demandlake.plans import forecasting
    plan = _plan(forecasting.forecast_ets(spark, sf0001))
    # One explicit-count exchange on the bucket feeds the grouped fit; no second shuffle on the keys.
    assert plan.count("hashpartitioning(_bucket") == 1 and "REPARTITION_BY_NUM" in plan
    fit = plan[plan.index("FlatMapGroupsInPandas"):]
    first_exchange = fit[fit.index("Exchange"):].split("\n")[0]
    assert "_bucket" in first_exchange, first_exchange


REPEATS_DROPPED = [queries.source_reconciliation, ingestion.ingest_daily_sales, panels.to_panel]


@pytest.mark.parametrize("job", REPEATS_DROPPED)
def test_repeats_of_daily_rows_are_dropped_after_the_shuffle(spark, sf001, job):
    """Before it, a hash table would hold every row of a file split; then the shuffle is by all columns."""
    plan = _plan(job(spark, sf001))
    deals = [line for line in plan.splitlines() if "hashpartitioning" in line and "load_id" in line]
    assert deals and not any("msqtbuo" in line for line in deals)


@pytest.mark.parametrize("job", [ingestion.ingest_daily_sales, panels.to_panel, classification.class_crosstab,
                                 classification.pattern_by_length, classification.pattern_length_grid,
                                 classification.pattern_summary])
def test_no_hash_table_holds_all_daily_rows_of_a_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any("Aggregate(keys=" in line and "load_id" in line for line in plan.splitlines())
