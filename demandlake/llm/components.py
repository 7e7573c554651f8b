"""Connected components of a link table, as alternating star contractions.

Large-star links every larger neighbour of a node to the smallest id around it,
small-star does the same for the smaller neighbours. Repeating both turns each
component into a star around its smallest id in few passes, with work in
proportion to the links and no component held by one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import drop_folder, new_folder, written


def _around(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_around(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = _around(edges)
    return (edges.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(id, component)`` per linked id other than its component's smallest.

    ``component`` is the smallest id reachable. Links to itself and links with
    a null end are ignored; an empty link table gives an empty result.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    spark = links.sparkSession
    edges = written(edges, "links", path := new_folder(spark, "links"))
    before = _state(edges)
    while before[0]:
        edges = written(_small_star(_large_star(edges)).distinct(), "links", new := new_folder(spark, "links"))
        after = _state(edges)
        drop_folder(spark, path)
        path = new
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a label is its group's smallest row."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels = up
    return labels
