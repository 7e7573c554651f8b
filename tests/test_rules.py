import pytest
from pyspark.sql import functions as F

from demandlake.plans.ingestion import rule_transform, rules_overlay
from demandlake.sources.rules import Rule, RuleError, apply_rules, load_rules
from demandlake.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_output_columns_follow_the_rules(spark, folder):
    import os
    from table_checks import data_root
    d = os.path.join(data_root(), folder)
    rules = load_rules(Tables(spark, d).transform_rules, "daily_sales")
    expected = []
    for r in rules:
        if r.fldnm_out and r.fldnm_out.lower() not in expected:
            expected.append(r.fldnm_out.lower())
    out = rule_transform(spark, d)
    assert out.columns == expected
    assert out.count() == Tables(spark, d).daily_sales.count()


def _raw(spark):
    return spark.createDataFrame([("7", " 12 ", "2024-03-05")], "material string, customer string, calday string")


def test_rules_apply_in_position_order_and_drop_blank_outputs(spark):
    rules = [
        Rule("t", 10, "VARCHAR", "lpad(trim(MATERIAL), 4, '0')", "MATERIAL", None),
        Rule("t", 20, "DATE", "CALDAY", "CALDAY", None),
        Rule("t", 30, "VARCHAR", "date_format(CALDAY, 'yyyyMM')", "CALMONTH", None),
        Rule("t", 40, "VARCHAR", "CUSTOMER", None, "trim(CUSTOMER) <> ''"),
        Rule("t", None, "INTEGER", "-1", "STEP", None),
    ]
    row = apply_rules(_raw(spark), rules).collect()[0]
    assert row.asDict() == {"material": "0007", "calday": __import__("datetime").date(2024, 3, 5),
                            "calmonth": "202403", "step": -1}


def test_unparseable_rule_names_itself(spark):
    # Deliberately broken expression, made up for the test.
    rules = [Rule("daily_sales", 700, "VARCHAR", "lpad(trim(MATERIAL), 18", "MATERIAL", None)]
    with pytest.raises(RuleError, match="daily_sales/700"):
        apply_rules(_raw(spark), rules)


def test_overlay_replaces_generated_rules_and_keeps_unpositioned(spark, sf001):
    out = rules_overlay(spark, sf001)
    stock = out.where(F.col("ohdest") == "stock_levels")
    assert stock.where(F.col("posit").isNull()).count() == 1
    assert out.groupBy("ohdest", "posit").count().where("count > 1 AND posit IS NOT NULL").count() == 0
