"""Parent-child trees, walked by pointer jumping.

A node is a root when its parent is null or not in the table. Every node
keeps a pointer to an ancestor; each step replaces it with that ancestor's own
pointer, which doubles the distance covered, so a tree of depth d takes about
log2(d) steps rather than d. Only unfinished nodes are joined, and each step is
checkpointed to the shared folder, so plans stay flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.session import checkpoint_root

OPEN, ROOTED, LOOPED = 0, 1, 2


def tree_paths(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """One row per node: ``key``, ``RootKey``, ``Depth`` and ``Path`` (keys from the root down).

    ``nodes`` must hold one row per key. Columns other than ``key`` and
    ``parent`` are dropped. A node on a reporting loop, or below one, has null
    root, depth and path: it is found as soon as the keys between it and its
    pointer hold its own key, or its pointer's.
    """
    checkpoint_root(nodes.sparkSession)
    edges = nodes.select(F.col(key).alias("node"), F.col(parent).alias("parent"))
    none = F.array().cast(f"array<{dict(edges.dtypes)['node']}>")
    is_root = F.col("known").isNull()
    state = (edges.join(edges.select(F.col("node").alias("known")), F.col("parent") == F.col("known"), "left")
             .select("node", F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("anc"),
                     F.when(is_root, none).otherwise(F.array("node")).alias("seg"),
                     F.when(is_root, ROOTED).otherwise(OPEN).alias("status")).checkpoint())
    while not state.where(F.col("status") == OPEN).isEmpty():
        above = state.select(*[F.col(c).alias(f"t_{c}") for c in state.columns])
        looped = (F.col("t_status") == LOOPED) | F.array_contains("t_seg", F.col("node"))
        moved = (state.where(F.col("status") == OPEN).join(above, F.col("anc") == F.col("t_node"))
                 .select("node", F.col("t_anc").alias("anc"),
                         F.when(looped, none).otherwise(F.concat("t_seg", "seg")).alias("seg"),
                         F.when(looped, LOOPED).otherwise(F.col("t_status")).alias("status")))
        state = state.where(F.col("status") != OPEN).union(moved).checkpoint()
    path = F.when(F.col("status") == ROOTED, F.concat(F.array("anc"), "seg"))
    return (state.select(F.col("node").alias(key), path.alias("Path"))
            .select(key, F.col("Path")[0].alias("RootKey"),
                    F.when(F.col("Path").isNotNull(), F.size("Path") - 1).cast("int").alias("Depth"), "Path"))


def paths_beside_loops(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """:func:`tree_paths`, with every node on a reporting loop taken as a root.

    So nodes below a loop have a path too, and only what reports through the
    loop is cut. A pointer that jumps as many steps as there are nodes without a
    path ends on a loop, and every node of a loop is such an end.
    """
    paths = tree_paths(nodes, key, parent)
    lost = nodes.join(paths.where("Path IS NULL").select(key), key)
    steps = lost.count()
    if not steps:
        return paths
    jumps = lost.select(F.col(key).alias("node"), F.col(parent).alias("anc")).checkpoint()
    for _ in range(steps.bit_length()):
        further = jumps.select(F.col("node").alias("anc"), F.col("anc").alias("next"))
        jumps = jumps.join(further, "anc").select("node", F.col("next").alias("anc")).checkpoint()
    on_loop = jumps.select(F.col("anc").alias(key)).distinct().withColumn("_looped", F.lit(True))
    cut = nodes.join(on_loop, key, "left").withColumn(parent, F.when(F.col("_looped").isNull(), F.col(parent)))
    return tree_paths(cut, key, parent)


def subtree_totals(paths: DataFrame, key: str, own: DataFrame, value: str) -> DataFrame:
    """Per node: its ``value``, the sum over itself and every node below it, and the number below it.

    ``paths`` comes from :func:`tree_paths`; ``own`` holds ``key`` and ``value``
    with one row per key. After step k a node has the sum over the nodes less
    than 2^k levels below it; then it gets the sums of those 2^k levels below.
    Nodes without a path count only for themselves.
    """
    kind = own.agg(F.sum(value)).schema[0].dataType
    state = (paths.select(F.col(key).alias("node"),
                          F.when(F.size("Path") > 1, F.try_element_at("Path", F.lit(-2))).alias("up"))
             .join(own.select(F.col(key).alias("node"), F.col(value).cast(kind).alias("total")), "node", "left")
             .withColumn("n", F.lit(1).cast("long")).checkpoint())
    while not state.where("up IS NOT NULL").isEmpty():
        below = (state.where("up IS NOT NULL").groupBy(F.col("up").alias("node"))
                 .agg(F.sum("total").alias("more"), F.sum("n").alias("more_n")))
        summed = state.join(below, "node", "left").select(
            "node", "up", F.coalesce(F.col("total") + F.col("more"), "total", "more").cast(kind).alias("total"),
            (F.col("n") + F.coalesce("more_n", F.lit(0))).alias("n"))
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        moved = summed.where("up IS NOT NULL").join(above, "up").select("node", F.col("next").alias("up"), "total", "n")
        state = summed.where("up IS NULL").union(moved).checkpoint()
    team = state.select(F.col("node").alias(key), F.col("total").alias("team_total"), (F.col("n") - 1).alias("team_size"))
    return paths.select(key).join(own.select(key, value), key, "left").join(team, key, "left")
