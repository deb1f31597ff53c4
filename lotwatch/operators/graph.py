"""Root finding and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which keeps query plans short and limits the cost
of a lost executor to its share of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2, when

from lotwatch.operators.frames import union_by_name
from lotwatch.operators.skew import skew_join
from lotwatch.session import materialize_and_count


def find_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` links to find the root (``end``) and depth (``steps``) of each ``node``.

    A root is a node whose parent is null or is not a known node. Both columns are null if the path
    leads into a cycle. Uses pointer jumping: in each iteration, an unresolved node adopts the
    pointer of its current ancestor, doubling the distance covered.
    """
    known_nodes = links.select(col("node").alias("parent"), lit(1).alias("steps"))
    current, num_unresolved = materialize_and_count(
        skew_join(links, known_nodes, "parent", "left").select(
            "node",
            nvl2("steps", "parent", "node").alias("end"),
            coalesce("steps", lit(0)).cast("bigint").alias("steps"),
            col("steps").isNull().alias("done"),
        ),
        ~col("done"),
    )
    resolved = []
    prev_num_unresolved = None
    # The unresolved node nearest a root always resolves, so no progress means only cycles remain.
    while num_unresolved not in (0, prev_num_unresolved):
        pointers = union_by_name([*resolved, current]).toDF(
            "end", "next_end", "next_steps", "next_done"
        )
        advanced = skew_join(current.filter(~col("done")), pointers, "end").select(
            "node",
            col("next_end").alias("end"),
            (col("steps") + col("next_steps")).alias("steps"),
            col("next_done").alias("done"),
        )
        resolved.append(current.filter("done"))
        prev_num_unresolved = num_unresolved
        current, num_unresolved = materialize_and_count(advanced, ~col("done"))
    return union_by_name([*resolved, current]).select(
        "node", *(when(col("done"), col(name)).alias(name) for name in ("end", "steps"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s smallest node.

    Each iteration links every node to its smallest neighbour, if smaller than itself, and contracts
    the resulting trees to their roots, until no edges remain between different nodes.
    """
    labels = None
    while True:
        symmetric_edges = union_by_name(
            [edges, edges.select(col("b").alias("a"), col("a").alias("b"))]
        )
        parent_links = symmetric_edges.groupBy(col("a").alias("node")).agg(
            F.min(when(col("b") < col("a"), col("b"))).alias("parent")
        )
        roots = find_roots(parent_links).select("node", col("end").alias("component"))
        labels = roots if labels is None else _relabel(labels, "component", roots)
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots)
        edges, num_edges = materialize_and_count(
            contracted.filter(col("a") != col("b")).distinct()
        )
        if not num_edges:
            return labels.select("node", "component")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined = skew_join(df, roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
