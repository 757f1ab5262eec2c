"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from deskpulse.llm.tables import (
    Store,
    explode_salts,
    with_salt,
    collect_salt_mask,
    with_group_totals,
)


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return ``node`` and ``component_id`` (the smallest reachable node) for each node connected to a smaller one.

    ``links`` is an edge list with two id columns. The number of iterations is logarithmic in the component
    size. Each iteration is materialized, and the edges of high-degree nodes are salted to avoid skew.
    """
    id_columns = links.columns
    edges = links.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("parent")
    ).filter("node > parent")
    while True:
        edges = store(edges.distinct(), "edges")
        if _has_converged(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges = _large_star(store(_small_star(edges), "edges"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").isEmpty()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    edges = with_group_totals(
        edges, ["node"], "parent", F.min("parent").alias("smallest")
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return edges.select(child.alias("node"), col("smallest").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent, if it has one."""
    children = with_salt(edges, "node")
    parent_edges = edges.select(
        col("node").alias("parent"), col("parent").alias("above")
    )
    parents = (
        children.unionByName(parent_edges, allowMissingColumns=True)
        .groupBy("parent")
        .agg(F.min("above").alias("above"), collect_salt_mask())
        .filter(col("above").isNotNull())
    )
    with_grandparents = children.join(
        explode_salts(parents), ["parent", "salt"], "left"
    )
    return with_grandparents.select("node", coalesce("above", "parent").alias("parent"))
