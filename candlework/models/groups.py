"""Symbol groups, defined as the connected components of the return similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.models.components import find_component_roots
from candlework.scratch import materialize


def find_connected_groups(pairs: DataFrame) -> DataFrame:
    """Return each symbol in ``pairs`` with its ``group_code`` (the group's smallest code) and ``group_size``."""
    node_roots = find_component_roots(pairs.select("code_a", "code_b"))
    sizes = materialize(
        node_roots.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    )
    members = node_roots.join(sizes, "root").unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return members.select(
        F.col("node").alias("ts_code"), F.col("root").alias("group_code"), "group_size"
    )
