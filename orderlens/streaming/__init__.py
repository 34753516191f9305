"""Structured Streaming jobs: fact append, running marts, dedup, late routing, validation."""

from orderlens.streaming.jobs import (
    Feed,
    StreamLocation,
    read_feed,
    start_append,
    start_complete,
    start_routed,
    write_routed_batch,
    stream_category_performance,
    stream_dedup_orders,
    stream_fact_sales,
    stream_ingest_validation,
    stream_monthly_revenue,
    stream_on_time_daily_revenue,
    stream_region_segment_mart,
)

__all__ = [
    "Feed",
    "StreamLocation",
    "read_feed",
    "start_append",
    "start_complete",
    "start_routed",
    "write_routed_batch",
    "stream_category_performance",
    "stream_dedup_orders",
    "stream_fact_sales",
    "stream_ingest_validation",
    "stream_monthly_revenue",
    "stream_on_time_daily_revenue",
    "stream_region_segment_mart",
]
