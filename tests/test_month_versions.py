"""The streamed daily-sales table before, between and after the steps of a merge."""

import datetime as dt

import pytest

from demandlake.streaming import delta_ingest as di


def _batch(spark, rows):
    """Raw sales rows ``(material, day, quantity, file)``; all other columns are null."""
    made = [{"material": m, "calday": d, "sls_qt_so": q, "src_file": f} for m, d, q, f in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in di.RAW_COLUMNS) for r in made], di.RAW_SCHEMA)


def _rows(spark, table):
    return sorted((r.material, r.calmonth, r.sls_qt_so) for r in di.read_table(spark, table).collect())


JAN, FEB = dt.date(2024, 1, 5), dt.date(2024, 2, 5)


def test_a_restated_month_replaces_only_itself(spark, tmp_path):
    table = str(tmp_path / "table")
    assert _rows(spark, table) == []
    di.merge_batch(_batch(spark, [("A", JAN, 1.0, "sales_day_202401.csv"), ("A", FEB, 2.0, "sales_day_202402.csv"), ("B", None, 9.0, "sales_day_202402.csv")]), table)
    february = di.current_months(spark, table)["202402"]
    di.merge_batch(_batch(spark, [("A", JAN, 5.0, "sales_day_202401_r1.csv")]), table)
    assert _rows(spark, table) == [("A", "202401", 5.0), ("A", "202402", 2.0)]
    assert di.current_months(spark, table)["202402"] == february
    assert len(di.superseded(spark, table)) == 1


@pytest.mark.parametrize("step", ["_names", "publish", "rename"])
def test_a_stop_between_two_steps_leaves_the_old_month(spark, tmp_path, monkeypatch, step):
    table = str(tmp_path / "table")
    di.merge_batch(_batch(spark, [("A", JAN, 1.0, "sales_day_202401.csv")]), table)
    restated = _batch(spark, [("A", JAN, 5.0, "sales_day_202401_r1.csv")])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step == "rename":
            patch.setattr(di.json, "dumps", lambda *_, **__: stop())
        elif step == "publish":
            patch.setattr(di, "publish", stop)
        else:
            names = di._names
            patch.setattr(di, "_names", lambda spark, path: stop() if "/data/" in path else names(spark, path))
        with pytest.raises(KeyboardInterrupt):
            di.merge_batch(restated, table)
    assert _rows(spark, table) == [("A", "202401", 1.0)]
    di.merge_batch(restated, table)
    di.merge_batch(restated, table)
    assert _rows(spark, table) == [("A", "202401", 5.0)]


def test_late_rows_are_added_without_rewriting_their_month(spark, tmp_path):
    table = str(tmp_path / "table")
    di.merge_batch(_batch(spark, [("A", JAN, 1.0, "sales_day_202401.csv"), ("B", JAN, 2.0, "sales_day_202401.csv")]), table)
    january = di.current_months(spark, table)["202401"]["folders"]
    late = _batch(spark, [("A", JAN, 1.0, "sales_day_202402.csv"), ("A", FEB, 3.0, "sales_day_202402.csv")])
    for _ in range(2):
        di.merge_batch(late, table)
        assert _rows(spark, table) == [("A", "202401", 1.0), ("A", "202401", 1.0), ("A", "202402", 3.0), ("B", "202401", 2.0)]
        assert di.current_months(spark, table)["202401"]["folders"][:-1] == january
    di.merge_batch(_batch(spark, [("C", JAN, 7.0, "sales_day_202401_r2.csv")]), table)
    di.merge_batch(_batch(spark, [("D", JAN, 8.0, "sales_day_202401_r1.csv"), ("D", FEB, 8.0, "sales_day_202402.csv")]), table)
    assert _rows(spark, table) == [("A", "202402", 3.0), ("C", "202401", 7.0), ("D", "202402", 8.0)]
    assert di.superseded(spark, table) and di.current_months(spark, table)["202401"]["level"] == 2
