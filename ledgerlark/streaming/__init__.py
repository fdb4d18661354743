"""Incremental loads as Structured Streaming jobs.

A file-source stream delivers arriving rows in micro-batches; ``foreachBatch``
runs the flow's insert-only staging load on each batch and then re-syncs the
atomic table from all of staging, never from the batch alone. State lives in
the layer tables and in the stream's checkpoint, so a stopped job restarts
where it left off, and a replayed batch adds nothing twice.
"""

from ledgerlark.streaming.jobs import (
    BatchStamps,
    Source,
    balance_file_stream,
    bond_quote_stream,
    gold_quote_stream,
    listing_page_stream,
    rate_doc_stream,
    run_stream,
    workbook_file_stream,
)

__all__ = [
    "BatchStamps",
    "Source",
    "balance_file_stream",
    "bond_quote_stream",
    "gold_quote_stream",
    "listing_page_stream",
    "rate_doc_stream",
    "run_stream",
    "workbook_file_stream",
]
