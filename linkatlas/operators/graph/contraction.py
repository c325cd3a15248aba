"""Multilevel graph contraction. A level is a table that maps each ``site`` to the ``group`` it is merged into."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.joins import lookup_join


def relabel_endpoints(
    edges: DataFrame, level: DataFrame, endpoint_cols: tuple[str, str]
) -> DataFrame:
    """Replace both endpoints of materialized edges with their groups. ``level`` must have a row for every node."""
    group_cols = {endpoint: f"{endpoint}_group" for endpoint in endpoint_cols}
    # Replace endpoints only after both joins, or a hub's edges would become identical rows that salting can't spread.
    for endpoint, group_col in group_cols.items():
        mapping = level.select(
            F.col("site").alias(endpoint), F.col("group").alias(group_col)
        )
        edges = lookup_join(
            edges, mapping, endpoint, stored=endpoint == endpoint_cols[0]
        )
    return edges.withColumns(
        {endpoint: F.col(group_col) for endpoint, group_col in group_cols.items()}
    ).drop(*group_cols.values())


def flatten_levels(levels: list[DataFrame]) -> DataFrame:
    """Map each ``site`` in the first level to its top-level ``group``.

    Levels must be materialized, and each level's nodes are the previous level's groups.
    """

    def compose_levels(parent_level: DataFrame, level: DataFrame) -> DataFrame:
        joined = lookup_join(
            level,
            parent_level.selectExpr("site AS group", "group AS top"),
            "group",
            stored=True,
        )
        return joined.select("site", F.coalesce("top", "group").alias("group"))

    return reduce(compose_levels, reversed(levels)).select("site", "group")
