"""A persistent ledger of ingested files, used to process each file exactly once."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from threadlens.scratch import materialize
from threadlens.sources.stored_table import StoredTable

FILES_PER_BATCH = 1_000_000


def iter_unprocessed_batches(
    ledger: StoredTable, files: DataFrame, files_per_batch: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield numbered batches of roughly `files_per_batch` files whose `path` is not yet in the ledger.

    Each batch is recorded before it is yielded, and the last batch from the previous run is replayed first. A job
    that stores its output by batch number therefore recovers an interrupted batch with exactly the same files.
    An empty ledger always yields at least one batch, which may be empty.
    """
    next_version = ledger.next_version()
    if next_version:
        yield next_version - 1, ledger.changes(next_version - 1)
        files = materialize(files.join(ledger.read(), "path", "left_anti"), "new-files")
    num_batches = max(
        math.ceil(files.count() / files_per_batch), 0 if next_version else 1
    )
    for batch_index in range(num_batches):
        ledger.upsert(
            files.filter(pmod(xxhash64("path"), lit(num_batches)) == batch_index),
            next_version + batch_index,
        )
        yield next_version + batch_index, ledger.changes(next_version + batch_index)
