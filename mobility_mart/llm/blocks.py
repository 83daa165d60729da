"""Apply vectorized functions to a text column in Arrow batches of about 1 MiB."""

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BLOCK_BYTES = 1 << 20
# Spark's default batches are much larger, and the JVM and Python each buffer twice the batch size.
_TRANSFER_BYTES = 4 << 20

TextBatchFn = Callable[[pa.BinaryArray], Mapping[str, Sequence]]


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def map_text_batches(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    batch_fn: TextBatchFn,
    schema: str,
    text: Column | str = "text",
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the ``schema`` columns for each row of ``df``.

    ``batch_fn`` receives a batch of complete texts as non-null bytes and returns the ``schema``
    columns. As a side effect, this sets the session's maximum Arrow batch size.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _TRANSFER_BYTES
    )
    source = df.select(*passthrough_cols, to_utf8_bytes(text).alias("_text"))
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "_text"):
            columns = batch_fn(batch["_text"])
            result = batch.drop_columns("_text")
            for field in arrow_schema:
                result = result.append_column(
                    field, pa.array(columns[field.name], field.type)
                )
            yield result

    return source.mapInArrow(
        process_batches, StructType(source.schema.fields[:-1] + added_schema.fields)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit ``column`` to 1 MiB each, exceeding it by at most one text."""
    _release_memory()
    for batch in batches:
        sizes = byte_lengths(batch[column])
        block_ids = (np.cumsum(sizes) - sizes) // _BLOCK_BYTES
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and each text's offsets into it."""
    _, offsets_buffer, data = texts.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    start = (
        int(np.frombuffer(offsets_buffer, offset_type)[texts.offset])
        if len(texts)
        else 0
    )
    offsets = lengths_to_offsets(byte_lengths(texts))
    return np.frombuffer(data or b"", np.uint8)[start : start + offsets[-1]], offsets


def lower_ascii(texts: pa.Array) -> pa.StringArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return pc.ascii_lower(as_strings(texts))


def as_strings(texts: pa.Array) -> pa.StringArray:
    """View bytes as strings without UTF-8 validation, for Arrow's ASCII-only kernels."""
    return texts.cast(pa.binary()).view(pa.string())


def _release_memory() -> None:
    """Release memory left over from earlier tasks, since Spark reuses Python workers."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
