"""Root resolution and connected components, with iteration counts logarithmic in path length.

Each iteration is written to the shared checkpoint directory. This truncates the lineage, so
losing an executor costs at most the current iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachtally.operators.joins import lookup_join
from coachtally.sources.storage import materialize_with_metrics


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow `(node, target)` pointers, one per node, to a root with no outgoing pointer.

    Returns `(node, root, hops)` for every pointer. Both `root` and `hops` are null if the path
    leads into a cycle. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    initial_paths = pointers.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    paths, unresolved_count = _materialize_and_count(initial_paths, ~F.col("ended"))
    previous_count = None
    # Each iteration resolves at least one remaining acyclic path, so no progress means only cycles.
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        paths, unresolved_count = _materialize_and_count(
            _jump_pointers(paths), ~F.col("ended")
        )
    return paths.select(
        "node",
        F.when(F.col("ended"), F.col("target")).alias("root"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "ended").alias("onward"),
    )
    unresolved = paths.filter(~F.col("ended"))
    extended_paths = lookup_join(
        unresolved, successors, "target", "left", row_id="node"
    ).select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )
    return paths.filter("ended").unionByName(extended_paths)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column DataFrame of undirected edges.

    Returns `(node, component)`, where `component` is the smallest node in the component. That
    smallest node has no row of its own.

    Edges are redirected toward smaller nodes until every component is a star, using the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows.
    """
    src, dst = input_edges.columns
    edges, changed_count = _materialize_and_count(
        input_edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct(),
        F.lit(True),
    )
    while changed_count:
        edges, changed_count = _materialize_and_count(
            _run_star_contraction(edges), F.col("moved")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step; `moved` flags edges changed by either."""

    def with_min_neighbour(df: DataFrame, endpoint: str) -> DataFrame:
        min_neighbours = df.groupBy(F.col("high").alias(endpoint)).agg(
            F.min("low").alias("least")
        )
        return lookup_join(
            df,
            min_neighbours,
            endpoint,
            "left",
            spread_by=["high", "low"],
            sized_like=edges,
            probe=edges,
        )

    # Large star: replace each edge's lower endpoint with its smallest lower neighbour, if any.
    large_star_edges = with_min_neighbour(edges, "low").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )
    # Small star: connect each node and its other lower neighbours to its smallest neighbour.
    needs_redirect = F.col("low") != F.col("least")
    return (
        with_min_neighbour(large_star_edges, "high")
        .select(
            F.when(needs_redirect, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | needs_redirect).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize an iteration's result and count the rows that match `condition`."""
    materialized, metrics = materialize_with_metrics(
        df, "graph-pass", rows=F.count_if(condition)
    )
    return materialized, metrics["rows"]
