"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    In every round each id takes the smallest label among its neighbours, then
    the label of that label, so chains shorten by more than half at a time.
    """
    both = links.union(links.select("b", "a")).toDF("id", "near").where("id != near").distinct()
    both = materialize(both)
    labels = materialize(both.groupBy("id").agg(F.least("id", F.min("near")).alias("component")))
    while True:
        near = both.join(labels.toDF("near", "reached"), "near").groupBy("id").agg(F.min("reached").alias("reached"))
        closer = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "reached").alias("component")
        )
        jump = labels.toDF("component", "further")
        closer = materialize(
            closer.join(jump, "component", "left").select(
                "id", "old", F.least("component", F.coalesce("further", "component")).alias("component")
            )
        )
        labels = closer.select("id", "component")
        if closer.where("component != old").isEmpty():
            return labels
