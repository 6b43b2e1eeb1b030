"""Helpers for vectorised text processing within a task, in chunks of a few megabytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

CHUNK_BYTES = 2 * 1024 * 1024


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop]


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, row_bytes: int = 256
) -> Iterator[pa.Table]:
    """Group a task's rows into blocks of about ``block_bytes`` of ``text``, counting at least ``row_bytes`` per row.

    Block boundaries depend only on the rows, not on how the input was batched.
    """
    buffered, current_block_id, bytes_seen = [], 0, 0
    for batch in filter(len, batches):
        sizes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), row_bytes
        )
        block_ids, block_starts = np.unique(
            (bytes_seen + np.cumsum(sizes) - sizes) // block_bytes, return_index=True
        )
        bytes_seen += int(sizes.sum())
        for block_id, (start, stop) in zip(
            block_ids, pairwise([*block_starts, len(batch)])
        ):
            if block_id != current_block_id:
                yield pa.Table.from_batches(buffered)
                buffered, current_block_id = [], block_id
            buffered.append(batch[start:stop])
    if buffered:
        yield pa.Table.from_batches(buffered)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column, since Spark tolerates them and Arrow does not."""
    return make_valid_utf8(column).alias(column)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str | Column = "text",
) -> Column:
    """Apply ``function`` to each chunk of a text column as an Arrow UDF. It must return one value per text."""

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in chunks(texts)])

    return apply(sanitize_utf8(column) if isinstance(column, str) else column)


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_cloudpickle(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size once per Python worker, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, which is not URI-escaped, to an Arrow file system and a path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://"), safe=":/@")
    )
