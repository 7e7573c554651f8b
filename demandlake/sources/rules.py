"""Rule-driven typing of raw tables.

A rule set (``transform_rules`` rows sharing one ``ohdest``) describes how a
raw table becomes a typed table: each rule is a Spark SQL expression
(``trnsfrm``) over raw columns and earlier outputs, cast to ``fieldtp`` and
named ``fldnm_out``; a blank output name computes nothing visible, and a
``where_clause`` keeps only rows where it holds. The rules themselves are a
few dozen rows of metadata, so they are collected to the driver and turned
into one projection and one filter; the data never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import FIELD_TYPES

RULE_COLUMNS = ["ohdest", "posit", "datatype", "fldnm_in", "fieldtp", "trnsfrm", "fldnm_out", "where_clause"]


@dataclass(frozen=True)
class Rule:
    ohdest: str
    posit: int | None
    fieldtp: str
    trnsfrm: str
    fldnm_out: str | None
    where_clause: str | None

    @property
    def label(self) -> str:
        return f"{self.ohdest}/{self.posit}"


class RuleError(ValueError):
    """A rule whose expression does not parse or does not resolve."""


def load_rules(rules: DataFrame, ohdest: str) -> list[Rule]:
    """The rules of one set in position order, a rule without position last."""
    rows = (rules.where(F.col("ohdest") == ohdest)
            .orderBy(F.col("posit").asc_nulls_last()).collect())
    return [Rule(r.ohdest, r.posit, (r.fieldtp or "VARCHAR").upper(), r.trnsfrm, r.fldnm_out, r.where_clause)
            for r in rows]


def _expr(rule: Rule, text: str):
    try:
        return F.expr(text)
    except ParseException as exc:
        raise RuleError(f"rule {rule.label}: cannot parse {text!r}: {exc}") from exc


def apply_rules(raw: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply a rule set to a raw table; output columns in rule order, lower case."""
    df = raw
    outputs: list[str] = []
    filters = []
    for rule in rules:
        spark_type = FIELD_TYPES.get(rule.fieldtp)
        if spark_type is None:
            raise RuleError(f"rule {rule.label}: unknown field type {rule.fieldtp!r}")
        value = _expr(rule, rule.trnsfrm).cast(spark_type)
        try:
            if rule.fldnm_out:
                name = rule.fldnm_out.lower()
                df = df.withColumn(name, value)
                if name not in outputs:
                    outputs.append(name)
            else:
                df.select(value)
            if rule.where_clause and rule.where_clause.strip():
                cond = _expr(rule, rule.where_clause)
                df.select(cond)
                filters.append(cond)
        except AnalysisException as exc:
            raise RuleError(f"rule {rule.label}: {exc}") from exc
    for cond in filters:
        df = df.where(cond)
    return df.select(*outputs)


def identity_rules(spark: SparkSession, tables: dict[str, list[str]]) -> DataFrame:
    """One pass-through rule per column of each raw table, at 100 times its position."""
    rows = [(name, 100 * (i + 1), "CHAR", c.upper(), "VARCHAR", c.upper(), c.upper(), None)
            for name, cols in tables.items() for i, c in enumerate(cols)]
    schema = ("ohdest string, posit int, datatype string, fldnm_in string, fieldtp string, "
              "trnsfrm string, fldnm_out string, where_clause string")
    return spark.createDataFrame(rows, schema)


def overlay_rules(generated: DataFrame, handwritten: DataFrame) -> DataFrame:
    """Hand-written rules replace generated ones at the same position and add the rest."""
    scope = generated.select("ohdest").distinct()
    hand = handwritten.join(scope, "ohdest", "left_semi").select(*RULE_COLUMNS)
    kept = generated.join(hand.select("ohdest", "posit"), ["ohdest", "posit"], "left_anti")
    return kept.select(*RULE_COLUMNS).unionByName(hand)
