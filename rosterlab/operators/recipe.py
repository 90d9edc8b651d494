"""Feature recipes: chains of table transforms that can be saved and replayed on new data.

A recipe is a Spark ML ``PipelineModel`` of ``SQLTransformer`` stages, so it
is saved and loaded with Spark's own ML persistence and replays exactly the
same statements on any DataFrame with the needed columns.  Step builders
cover the common feature steps; any other step is a SQL statement over
``__THIS__``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame


def ratio_step(a: str, b: str, name: str) -> SQLTransformer:
    """a / b, null when b is null or 0."""
    return SQLTransformer(statement=f"SELECT *, try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS {name} FROM __THIS__")


def rolling_mean_step(col: str, n: int, name: str, by: Sequence[str], order: str) -> SQLTransformer:
    """Mean of the current and n - 1 previous rows per entity, null unless all n have a value."""
    frame = (f"PARTITION BY {', '.join(by)} ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW")
    return SQLTransformer(statement=(
        f"SELECT *, CASE WHEN count({col}) OVER ({frame}) = {n} THEN avg({col}) OVER ({frame}) END AS {name} "
        f"FROM __THIS__"
    ))


def sql_step(statement: str) -> SQLTransformer:
    return SQLTransformer(statement=statement)


class FeatureRecipe:
    """An ordered list of table transforms with save, load and replay."""

    def __init__(self, stages: Sequence[SQLTransformer] = ()):
        self.stages = list(stages)

    def add(self, stage: SQLTransformer) -> FeatureRecipe:
        self.stages.append(stage)
        return self

    def steps(self) -> list[str]:
        return [s.getStatement() for s in self.stages]

    def apply(self, df: DataFrame) -> DataFrame:
        return PipelineModel(stages=self.stages).transform(df)

    def save(self, path: str) -> None:
        """Save to a new folder; an existing folder is never replaced."""
        PipelineModel(stages=self.stages).write().save(path)

    @staticmethod
    def load(path: str) -> FeatureRecipe:
        return FeatureRecipe(PipelineModel.load(path).stages)
