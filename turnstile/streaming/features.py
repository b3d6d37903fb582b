"""Buyer features computed continuously as order rows land.

The order stream is joined to the static event side (decoded and geocoded once)
and to the centroid lookup, then appended to a Parquet table by the file sink,
whose commit log makes each micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators import features as feat


def start_buyer_features(orders: DataFrame, events: DataFrame, centroids: DataFrame, out_dir: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the feature rows of every arriving order to ``out_dir``."""
    rows = feat.buyer_features(orders, events, centroids)
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
