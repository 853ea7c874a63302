"""Reporting of model evaluation metrics."""

import json
import logging

from pyspark.sql import DataFrame

from bridgeflow.sources.folders import Folder

METRICS_FILE = "metrics.json"

logger = logging.getLogger(__name__)


def report_metrics(metrics_df: DataFrame, model_dir: str) -> dict[str, float | None]:
    """Log a single-row metrics DataFrame and save it as JSON in `model_dir`."""
    metrics = metrics_df.first().asDict()
    Folder(metrics_df.sparkSession, model_dir).write_text(
        METRICS_FILE, json.dumps(metrics)
    )
    logger.info("%s: %s", model_dir, metrics)
    return metrics
