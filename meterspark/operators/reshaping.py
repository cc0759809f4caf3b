"""Union multiple DataFrames into one long-format DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label_column`` with each one's label.

    Missing columns are filled with nulls.
    """
    labelled_dfs = [
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
