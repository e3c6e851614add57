"""Rows stored as compressed Arrow batches, for workloads that repeatedly scan the full dataset."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.operators.lineage import checkpoint

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class PackedRows:
    """A checkpoint with one row per Arrow batch, which avoids per-row decoding and conversion on read."""

    batches: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> PackedRows:
        """Eagerly serialize and checkpoint ``df``, preserving its partitioning and row order."""
        return cls(checkpoint(df.mapInArrow(_serialize_batches, "batch binary")))

    def map(self, func: Callable[[Batches], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to the deserialized batches, like ``mapInArrow`` on the original DataFrame."""
        return self.batches.mapInArrow(
            lambda serialized: func(_deserialize_batches(serialized)), schema
        )


def _serialize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(serialized: Batches) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in serialized:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_buffer(), options=options)
