"""An additive model that predicts a global mean plus one learned effect per factor.

Factors are fitted sequentially, coarsest first. Each effect is the mean residual from the earlier
factors, shrunk towards zero for levels with few legs. These are the baseline predictors of Koren,
"Factor in the Neighbors" (2010). Training runs one aggregation per factor, and the model is stored
as tables, so it scales to high-cardinality factors such as individual flights.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from offblock.schemas import Table
from offblock.scratch import broadcast_if_small, materialize
from offblock.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class EffectsModel:
    """Specification of an additive effects model. Fitted parameters are stored in a warehouse.

    Attributes:
        name: the prefix of the model's table names.
        factors: returns a mapping of factor name to level expression, in fitting order.
        shrinkage: the row count at which an observed effect is shrunk by half.
        default: the prediction used when the training set is empty.
    """

    name: str
    factors: Callable[[], Mapping[str, Column]]
    shrinkage: float
    default: float = 0.0

    def train(self, warehouse: Warehouse, df: DataFrame, target: Column) -> None:
        """Fit the model on ``df`` and publish it. ``target`` must not contain nulls."""
        levels = self._levels()
        cells = df.groupBy(*(level.alias(name) for name, level in levels.items()))
        cells = materialize(
            cells.agg(count("*").alias("n"), F.sum(target).alias("sum")), "cells"
        )
        mean = coalesce(F.sum("sum") / F.sum("n"), lit(self.default))
        residual_sum = F.sum(col("sum") - col("n") * col("prediction"))
        effect = (residual_sum / (F.sum("n") + self.shrinkage)).alias("effect")

        draft = warehouse.draft()
        draft.replace(self._mean_table(), cells.agg(mean.alias("mean")))
        cells = self._start(draft, cells)
        for name in levels:
            effects = cells.groupBy(col(name).alias("level")).agg(effect)
            draft.replace(self._effects_table(name), effects)
            cells = self._add_effect(draft, cells, name, col(name))
        draft.publish()

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add ``prediction`` using the published model. Null or unseen levels contribute 0."""
        release = warehouse.current()
        if not release.has(self._mean_table()):
            raise LookupError(
                f"No model {self.name} has been trained in {warehouse.location}"
            )
        df = self._start(release, df)
        for name, level in self._levels().items():
            df = self._add_effect(release, df, name, level)
        return df

    def _levels(self) -> dict[str, Column]:
        return {name: level.cast("string") for name, level in self.factors().items()}

    def _start(self, release: Release, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "prediction", lit(release.read(self._mean_table()).first().mean)
        )

    def _add_effect(
        self, release: Release, df: DataFrame, factor: str, level: Column
    ) -> DataFrame:
        effects = release.read(self._effects_table(factor))
        return (
            df.withColumn("level", level)
            .join(broadcast_if_small(effects, effects.count()), "level", "left")
            .withColumn("prediction", expr("prediction + coalesce(effect, 0)"))
            .drop("level", "effect")
        )

    def _mean_table(self) -> Table:
        return Table(f"{self.name}_mean", {"mean": "double"})

    def _effects_table(self, factor: str) -> Table:
        columns = {"level": "string", "effect": "double"}
        return Table(f"{self.name}_by_{factor}", columns, key=("level",))
