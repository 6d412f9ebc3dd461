"""Evaluate predictions against observed outcomes."""

import logging
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Metrics = dict[str, float | None]


class Backtest(NamedTuple):
    """Predictions and evaluation metrics for a holdout period."""

    predictions: DataFrame
    metrics: Metrics

    def report(self, output_dir: str) -> DataFrame:
        """Log the metrics, write them as JSON to a new directory, and return the predictions."""
        log.info("Backtest metrics, stored in %s: %s", output_dir, self.metrics)
        columns = [
            F.lit(value).cast("double").alias(name)
            for name, value in self.metrics.items()
        ]
        one_row = self.predictions.sparkSession.range(1, numPartitions=1)
        one_row.select(*columns).write.json(output_dir, ignoreNullFields=False)
        return self.predictions


def ranking_metrics(
    predictions: DataFrame, label_col: str, probability_col: str
) -> Metrics:
    """Compute the observed positive rate, the mean predicted probability and the ROC AUC.

    The AUC is None unless both classes are present.
    """
    scored = predictions.selectExpr(
        f"DOUBLE({label_col}) AS label", f"{probability_col} AS score"
    )
    positive_rate, mean_score = scored.selectExpr("avg(label)", "avg(score)").first()
    auc = None
    if positive_rate is not None and 0 < positive_rate < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
    return {
        "observed_share": positive_rate,
        "mean_probability": mean_score,
        "area_under_roc": auc,
    }
