"""Quarantine and report rejected rows without logging every one of them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, first, struct, to_json

log = logging.getLogger("readspark")


def quarantine_rows(
    df: DataFrame, path: str, description: str, level: int = logging.WARNING
) -> int:
    """Write rejected rows to Parquet and return their count. If there are any, log the count and one example."""
    observation = Observation()
    example = first(to_json(struct(*df.columns))).alias("example")
    df.observe(observation, expr("count(*) AS n"), example).write.parquet(path)
    metrics = observation.get
    if metrics["n"]:
        log.log(
            level,
            "%s: %d, listed in %s, such as %.300s",
            description,
            metrics["n"],
            path,
            metrics["example"],
        )
    return metrics["n"]
