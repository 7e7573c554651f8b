import datetime as dt
import os
import tempfile

from pyspark.sql.types import StringType, StructField, StructType

from demandlake.sources.delimited import read_daily_sales_files, read_delimited

# Made-up delivery lines: material, customer, plant, salesorg, calday, seven quantities.
JAN = [
    "000000000010000001;0000500001;P210;S200;2023-01-02;5;0;1;;;;",
    "10000001;0000500001 ;P210;S200;2023-01-03;-2.5;1;0;0;0;0;0",
    "000000000010000002;;P310;S300;2023-01-31;;;;;;;",
]
JAN_R1 = ["000000000010000001;0000500001;P210;S200;2023-01-02;7;0;1;0;0;0;0"]
FEB = ["0007;0000500002;P330;S300;2023-02-01;1e3;0;0;0;0;0;0"]


def _write(folder, name, lines, encoding="utf-8"):
    with open(os.path.join(folder, name), "w", encoding=encoding) as f:
        f.write("\n".join(lines) + "\n")


def test_daily_sales_files_are_stacked_by_name_and_read_by_position(spark):
    folder = tempfile.mkdtemp(prefix="delivery-")
    _write(folder, "sales_day_202301.csv", JAN)
    _write(folder, "sales_day_202301_r1.csv", JAN_R1)
    _write(folder, "sales_day_202302.csv", FEB)
    _write(folder, "sales_week_202301.csv", FEB)   # another delivery; must not be read
    _write(folder, "sales_day_202301.csv.bak", JAN)
    rows = read_daily_sales_files(spark, folder).collect()
    assert len(rows) == 5
    assert {r.src_file for r in rows} == {"sales_day_202301.csv", "sales_day_202301_r1.csv", "sales_day_202302.csv"}
    by = {(r.material, r.customer, r.calday, r.src_file): r for r in rows}
    first = by[("000000000010000001", "0000500001", dt.date(2023, 1, 2), "sales_day_202301.csv")]
    assert first.sls_qt_so == 5.0 and first.sls_qt_foc == 1.0 and first.sls_qt_dir is None
    assert by[("000000000010000001", "0000500001", dt.date(2023, 1, 2), "sales_day_202301_r1.csv")].sls_qt_so == 7.0
    # Unpadded ids and trailing blanks arrive as delivered; cleaning them is the ingest's job.
    second = by[("10000001", "0000500001 ", dt.date(2023, 1, 3), "sales_day_202301.csv")]
    assert second.sls_qt_so == -2.5
    empty = by[("000000000010000002", None, dt.date(2023, 1, 31), "sales_day_202301.csv")]
    assert all(getattr(empty, q) is None for q in ("sls_qt_so", "sls_qt_ret", "msqtbuo"))
    assert by[("0007", "0000500002", dt.date(2023, 2, 1), "sales_day_202302.csv")].sls_qt_so == 1000.0


def test_delimited_reads_a_latin1_delivery(spark):
    folder = tempfile.mkdtemp(prefix="delivery-")
    # Made-up customer names with non-ASCII letters, delivered in ISO-8859-1.
    _write(folder, "customers.csv", ["0000500001;Müller Großhandel", "0000500002;Café Ñandú"], encoding="latin-1")
    schema = StructType([StructField("soldto", StringType()), StructField("name1", StringType())])
    got = {r.soldto: r.name1 for r in read_delimited(spark, folder, schema, encoding="ISO-8859-1").collect()}
    assert got == {"0000500001": "Müller Großhandel", "0000500002": "Café Ñandú"}


def test_extract_filters_projects_caps_and_tags(spark):
    from pyspark.sql import functions as F
    from demandlake.sources.tables import extract
    df = spark.createDataFrame([(i, f"m{i}", i % 3) for i in range(20)], "id int, material string, grp int")
    out = extract(df, F.col("grp") == 1, ["id", "material"], source="erp")
    rows = out.collect()
    assert out.columns == ["id", "material", "source"]
    assert sorted(r.id for r in rows) == [i for i in range(20) if i % 3 == 1]
    assert {r.source for r in rows} == {"erp"}
    assert extract(df).columns == df.columns and extract(df).count() == 20


def test_present_in_matches_differently_named_keys_without_repeating_rows(spark):
    from demandlake.operators.relational import present_in
    left = spark.createDataFrame([("1", "S1", "a"), ("1", "S2", "b"), ("2", "S1", "c"), (None, "S1", "d")],
                                 "material string, salesorg string, v string")
    right = spark.createDataFrame([("1", "S1"), ("1", "S1"), ("2", "S9"), (None, "S1")], "matnr string, vkorg string")
    got = present_in(left, right, {"material": "matnr", "salesorg": "vkorg"}).collect()
    assert [r.v for r in got] == ["a"]
