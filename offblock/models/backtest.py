"""Model backtesting on held-out dates."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from offblock.schemas import Table
from offblock.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    {"model": "string", "release": "bigint", "measure": "string", "value": "double"},
)

Quality = dict[str, float | None]


@dataclass(frozen=True)
class Backtest:
    """A model's predictions alongside the actual values, and its evaluation metrics."""

    predictions: DataFrame
    quality: Quality


def split_by_date(df: DataFrame, test_start_date: str) -> tuple[DataFrame, DataFrame]:
    """Split by service date into a training set before ``test_start_date`` and a test set."""
    is_test = col("flight_date") >= lit(test_start_date).cast("date")
    return df.where(~is_test), df.where(is_test)


def record_backtest(
    warehouse: Warehouse,
    model_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], Quality],
) -> Backtest:
    """Write predictions to ``<model_name>_backtest`` and append metrics to ``model_quality``."""
    table = Table(f"{model_name}_backtest", dict(predictions.dtypes))
    draft = warehouse.draft()
    draft.replace(table, predictions)
    stored_predictions = draft.read(table)
    metrics = evaluate(stored_predictions)
    records = pa.table(
        {"measure": list(metrics), "value": pa.array(metrics.values(), "double")}
    )
    metadata = {"model": lit(model_name), "release": lit(draft.number)}
    draft.append(
        MODEL_QUALITY, warehouse.spark.createDataFrame(records).withColumns(metadata)
    )
    draft.publish()
    logger.info("Backtest of %s: %s", model_name, metrics)
    return Backtest(stored_predictions, metrics)
