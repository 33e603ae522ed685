"""Connected components of an undirected graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts with its
own id as label; each round a node takes the smallest label among itself
and its neighbours, then jumps to its label's label. Rounds repeat until no
label changes. Each round's labels are checkpointed to the shared
checkpoint folder, which cuts the growing lineage and lets a lost executor
recompute only the current round.

Edges should be sparse: to link every member of a group, pass a star (each
member linked to one representative) rather than all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``edges`` has columns ``src`` and
    ``dst`` of the same type. Returns ``id, component``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = (edges.select("src", "dst")
            .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .filter(F.col("src") != F.col("dst"))
            .distinct()
            .checkpoint())
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        from_neighbours = (both.join(labels.withColumnRenamed("id", "dst"), "dst")
                           .groupBy(F.col("src").alias("id"))
                           .agg(F.min("label").alias("n_label")))
        stepped = (labels.join(from_neighbours, "id", "left")
                   .select("id", F.least("label", F.coalesce("n_label", "label")).alias("label")))
        jumped = (stepped.alias("a")
                  .join(stepped.alias("b"), F.col("a.label") == F.col("b.id"), "left")
                  .select(F.col("a.id").alias("id"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label"))
                  .checkpoint())
        changed = (jumped.alias("n").join(labels.alias("o"), "id")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
