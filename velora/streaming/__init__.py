"""Structured Streaming jobs over arriving ride and rating files.

All jobs are restartable from their checkpoint folder and give the same final table whatever the
batch sizes and however late rows arrive:

* ride de-duplication keeps every ``ride_id`` seen in streaming state (no watermark, because a
  repeat may arrive days later) and appends each new ride once to an exactly-once file sink;
* counting jobs share that de-duplication and write each micro-batch's counts as the partition
  ``batch_id=N`` of an increments table; a replayed batch overwrites its own partition, so
  nothing is counted twice, and the result is the sum over partitions;
* rating upserts keep no streaming state: each micro-batch is merged into the stored current-ratings
  table with a latest-timestamp-wins rule, which is idempotent;
* bike positions keep each bike's latest ride in streaming state and write the changed bikes of each
  micro-batch as increments, of which the latest per bike counts.

For large streams, the RocksDB state store provider keeps the de-duplication state off-heap.
"""

__all__ = [
    
]
