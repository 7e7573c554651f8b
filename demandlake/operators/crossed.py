"""Least-squares reconciliation over two crossed hierarchies, without a matrix.

A node is a prefix of the first hierarchy's levels crossed with a prefix of the
second's, so nodes don't form a tree. The normal equations ``S'S x = S'y`` are
solved by conjugate gradients: ``S`` sums leaves to nodes, ``S'`` brings node
values back to their leaves. A problem (say, a version and month) that fits a
task takes all its steps there. In larger ones both sums are a shuffle by node
and one by leaf, and these problems take their steps in the same Spark jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

TOLERANCE, MOST_STEPS = 1e-11, 500
# About 300 MB with the leaves' labels and the places of their nodes.
LEAVES_IN_A_TASK = 500_000


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _drop(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _key(*values: str | int) -> Column:
    """Hash of a prefix in which a null is a value of its own."""
    parts = [F.lit(v) if isinstance(v, int) else c for v in values for c in ([v] if isinstance(v, int) else [F.col(v), F.col(v).isNull()])]
    return F.xxhash64(*parts)


def crossed_sums(leaves: DataFrame, first: Sequence[str], second: Sequence[str], group: Sequence[str], value: str,
                 depths: tuple[str, str] = ("first_depth", "second_depth")) -> DataFrame:
    """Sum of ``value`` for every node, with its two prefix lengths; columns outside the prefixes are null."""
    a, b = depths
    kinds = F.explode(F.array(*[F.struct(F.lit(i).alias(a), F.lit(j).alias(b)) for i in range(len(first) + 1) for j in range(len(second) + 1)]))
    rows = leaves.select(*group, *first, *second, value, kinds.alias("_kind")).select("*", f"_kind.{a}", f"_kind.{b}")
    cut = {c: F.when(F.col(d) > k, F.col(c)) for d, levels in ((a, first), (b, second)) for k, c in enumerate(levels)}
    return rows.withColumns(cut).groupBy(a, b, *first, *second, *group).agg(F.sum(value).alias(value))


def _prefixes(columns: Sequence[pa.ChunkedArray], rows: int) -> list[np.ndarray]:
    """Number of every row's prefix, for each prefix length from 0; a null is a value of its own."""
    found = [np.zeros(rows, dtype=np.int64)]
    for column in columns:
        codes = column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        found.append(np.unique(found[-1] * (codes.max(initial=0) + 1) + codes, return_inverse=True)[1])
    return found


def _solve(own: np.ndarray, base: np.ndarray, first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Leaf values of one problem by conjugate gradients, from the leaves' prefix numbers in both hierarchies."""
    kinds = [(a, b) for i, a in enumerate(first) for j, b in enumerate(second) if i + j < len(first) + len(second) - 2]
    nodes = [np.unique(a * (b.max() + 1) + b, return_inverse=True)[1].astype(np.int32) for a, b in kinds]

    def around(x: np.ndarray) -> np.ndarray:
        """For every leaf, the sum of ``x`` over all of its nodes but itself."""
        return sum((np.bincount(node, x)[node] for node in nodes), np.zeros(len(x)))

    x, r = np.zeros(len(own)), own + around(base)
    p, rr = r, r @ r
    limit = rr * TOLERANCE**2
    for _ in range(MOST_STEPS):
        if rr <= limit:
            return x
        q = around(p) + p
        length = rr / (p @ q)
        x, r = x + length * p, r - length * q
        before, rr = rr, r @ r
        p = r + rr / before * p
    raise ArithmeticError(f"no solution after {MOST_STEPS} steps")


def crossed_least_squares(leaves: DataFrame, first: Sequence[str], second: Sequence[str], group: Sequence[str],
                          leaf_base: str, node_base: str, out: str = "x", leaves_in_a_task: int = LEAVES_IN_A_TASK) -> DataFrame:
    """Leaf values whose sums come closest to the base forecasts of all nodes.

    ``leaves`` has one row per leaf and group. A leaf's own base is
    ``leaf_base``; that of any other node is the sum of ``node_base`` over its
    leaves. Returns the leaf columns, ``group`` and ``out``. Groups of more than
    ``leaves_in_a_task`` leaves are solved across tasks.
    """
    spark, kept = leaves.sparkSession, [*group, *first, *second]
    rows = leaves.select(*kept, F.col(leaf_base).cast("double").alias("_own"), F.col(node_base).cast("double").alias("_base"))
    rows = _stored(rows, f"{checkpoint_dir(spark).rstrip('/')}/leaves-{uuid.uuid4().hex}")
    # One row per problem, of which the calendar bounds the number.
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_size"))
    fits = F.col("_size") <= leaves_in_a_task

    def work(table: pa.Table) -> pa.Table:
        own, base = (table.column(c).to_numpy() for c in ("_own", "_base"))
        x = _solve(own, base, *[_prefixes([table.column(c) for c in levels], len(own)) for levels in (first, second)])
        return table.select(kept).append_column(out, pa.array(x))

    some = rows.join(F.broadcast(sizes.where(fits)), list(group), "left_semi")
    # The explicit count keeps adaptive execution from merging problems, small in bytes, into few tasks.
    dealt = some.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *group)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    solved = dealt.groupBy(*group).applyInArrow(work, f"{kinds}, {out} double")
    if not sizes.where(~fits).limit(1).count():
        return solved
    rest = rows.join(F.broadcast(sizes.where(~fits)), list(group), "left_semi")
    return solved.unionByName(_solved_across_tasks(rest, first, second, group, "_own", "_base", out))


def _solved_across_tasks(leaves: DataFrame, first: Sequence[str], second: Sequence[str], group: Sequence[str],
                         leaf_base: str, node_base: str, out: str) -> DataFrame:
    """The same for problems of any size, with two shuffles per step."""
    spark, levels = leaves.sparkSession, [*first, *second]
    nodes = F.array(*[_key(i, j, *first[:i], *second[:j]) for i in range(len(first) + 1) for j in range(len(second) + 1)
                      if i + j < len(levels)])
    state = leaves.select(*group, *levels, nodes.alias("_nodes"), F.col(leaf_base).cast("double").alias("_own"), F.col(node_base).cast("double").alias("_p"),
                          F.lit(0.0).alias("_x"), F.lit(0.0).alias("_r")).withColumn("_leaf", _key(*levels))
    kept = ["_nodes", "_own", "_p", "_x", "_r", *levels]

    def applied(rows: DataFrame) -> DataFrame:
        """Adds ``_q``: for every leaf, the sum of ``_p`` over all of its nodes, itself included."""
        long = rows.withColumn("_node", F.explode("_nodes"))
        sums = long.groupBy(*group, "_node").agg(F.sum("_p").alias("_sum"))
        back = long.join(sums, [*group, "_node"]).groupBy(*group, "_leaf").agg(F.sum("_sum").alias("_q"), *[F.first(c).alias(c) for c in kept])
        return back.withColumn("_q", F.col("_q") + F.col("_p"))

    folder = f"{checkpoint_dir(spark).rstrip('/')}/least-squares-{uuid.uuid4().hex}"
    target = F.col("_q") - F.col("_p") + F.col("_own")
    current = _stored(applied(state).withColumns({"_r": target, "_p": target}).drop("_q"), path := f"{folder}/start")
    limits = _stored(current.groupBy(*group).agg((F.sum(F.col("_r") * F.col("_r")) * TOLERANCE**2).alias("_limit")), f"{folder}/limits")

    for step in range(MOST_STEPS):
        tried = _stored(applied(current), new := f"{folder}/step-{step}")
        if step:
            _drop(spark, path)
        path = new
        dot = lambda a, b: F.sum(F.col(a) * F.col(b))
        sums = tried.groupBy(*group).agg(dot("_r", "_r").alias("_rr"), dot("_p", "_q").alias("_pq"), dot("_r", "_q").alias("_rq"), dot("_q", "_q").alias("_qq"))
        # One row per problem, of which the calendar bounds the number.
        length = F.coalesce(F.try_divide("_rr", "_pq"), F.lit(0.0))
        left = F.greatest(F.col("_rr") - 2 * F.col("_a") * F.col("_rq") + F.col("_a") * F.col("_a") * F.col("_qq"), F.lit(0.0))
        scales = sums.withColumn("_a", length).withColumn("_left", left).withColumn("_b", F.coalesce(F.try_divide("_left", "_rr"), F.lit(0.0)))
        open_ = scales.join(limits, list(group)).where(F.col("_left") > F.col("_limit")).limit(1).count()
        rest = F.col("_r") - F.col("_a") * F.col("_q")
        current = tried.join(F.broadcast(scales.select(*group, "_a", "_b")), list(group)).select(
            *group, "_leaf", "_nodes", "_own", *levels, (F.col("_x") + F.col("_a") * F.col("_p")).alias("_x"), rest.alias("_r"),
            (rest + F.col("_b") * F.col("_p")).alias("_p"))
        if not open_:
            return current.select(*group, *levels, F.col("_x").alias(out))
    raise ArithmeticError(f"no solution after {MOST_STEPS} steps")
