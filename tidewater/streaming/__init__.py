"""Incremental jobs over sample records that keep arriving.

``clean_samples_stream`` appends each arriving record, cleaned, to a Parquet
table; ``region_totals_stream`` keeps the region and ocean totals current.
Both use Structured Streaming with a checkpoint folder, so a stopped job
resumes where it left off with no record lost or counted twice.
"""

from tidewater.streaming.samples import (
    clean_samples_stream,
    drain,
    region_totals,
    region_totals_stream,
)

__all__ = ["clean_samples_stream", "region_totals_stream", "region_totals", "drain"]
