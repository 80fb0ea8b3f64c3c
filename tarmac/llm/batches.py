"""Smaller batches of rows between Spark and Python tasks.

Spark hands texts to Python by 10,000 rows at a time.  Each batch is held several times over, on
both sides, so long texts or sets can take more memory than all other work of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows of a batch that hold whole texts or what is made of them.
BATCH_ROWS = 1000
#: Session setting for the rows that Spark hands to Python at a time.
SENT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_ROWS``; a batch without rows stays."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)
