"""Token counts from flat token files, which hold raw token ids with a separator after each document and no index.

Files are split into blocks at fixed offsets, regardless of document boundaries, and each task scans its own
blocks for separators. A prefix scan over per-block summaries then gives each block the number of preceding
documents and the offset of the previous separator, which resolves documents spanning any number of blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhour.llm.batches import (
    blocks,
    chunks,
    sanitize_utf8,
    resolve_filesystem,
    broadcast_with_cloudpickle,
)
from tallyhour.llm.vocabulary import Vocabulary
from tallyhour.operators.running import with_preceding_max, with_running_sums
from tallyhour.sources.folders import HadoopFolder
from tallyhour.sources.scratch import materialize

BLOCK_TOKENS = 4 * 1024 * 1024
TEXT_BYTES_PER_FILE = 64 * 1024 * 1024

# The prefix scan processes a slice of this many blocks of a file in one task, then scans the per-slice totals.
_BLOCKS_PER_SLICE = 1024
_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path, length`` for the files in a folder or matching a glob pattern, without opening them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def token_id_dtype(vocabulary: Vocabulary) -> str:
    """Return the narrowest NumPy dtype that fits the vocabulary's token ids plus a separator id."""
    return "<u2" if vocabulary.size < 2**16 else "<u4"


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, run: str, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    vocabulary, (filesystem, root) = shared.value, resolve_filesystem(folder)
    for rows in blocks(batches, TEXT_BYTES_PER_FILE):
        filesystem.create_dir(root)
        filename = f"{run}-{uuid.uuid4().hex}.bin"
        with filesystem.open_output_stream(f"{root}/{filename}") as file:
            for token_ids in (
                vocabulary.encode_texts(texts)
                for batch in rows["text"].chunks
                for texts in chunks(batch)
            ):
                flat_ids = token_ids.values.to_numpy().astype(
                    token_id_dtype(vocabulary)
                )
                file.write(
                    np.insert(
                        flat_ids, token_ids.offsets.to_numpy()[1:], vocabulary.size
                    ).tobytes()
                )
            file_columns = {
                "path": pa.repeat(f"{folder}/{filename}", len(rows)),
                "length": pa.repeat(file.tell(), len(rows)),
            }
        yield from pa.table(
            {"doc_id": rows["doc_id"], **file_columns, "ordinal": np.arange(len(rows))}
        ).to_batches()


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str
) -> DataFrame:
    """Tokenize each full ``text`` into flat files in a new ``folder``, and return ``doc_id, path, length, ordinal``.

    The separator is the vocabulary's first unused id. Every row is written, including duplicates and null ids. A null
    or empty text produces only a separator, invalid UTF-8 is replaced with U+FFFD, and empty input writes no files.
    Each task attempt writes its own files, and files left by failed attempts are deleted at the end.
    """
    spark = docs.sparkSession
    run_id = uuid.uuid4().hex[:12]
    output_folder = HadoopFolder(spark, folder)
    if output_folder.exists():
        raise FileExistsError(folder)
    write_partition = partial(
        _write_files,
        folder=output_folder.full_path(),
        run=run_id,
        shared=broadcast_with_cloudpickle(spark, vocabulary),
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8())
    manifest = materialize(
        texts.mapInArrow(
            write_partition, "doc_id long, path string, length long, ordinal long"
        )
    )
    committed_files = {
        row.path.rpartition("/")[2]
        for row in manifest.filter("ordinal = 0").select("path").collect()
    }
    for filename in output_folder.names():
        if filename.startswith(run_id) and filename not in committed_files:
            HadoopFolder(spark, f"{folder}/{filename}").remove()
    return manifest


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            filesystem, path = resolve_filesystem(block["path"])
            expected_bytes = (block["stop"] - block["start"]) * dtype.itemsize
            with filesystem.open_input_file(path) as file:
                data = file.read_at(expected_bytes, block["start"] * dtype.itemsize)
            if len(data) < expected_bytes:
                raise OSError(f"{block['path']} is shorter than it was listed")
            separator_offsets = (
                np.flatnonzero(np.frombuffer(data, dtype) == separator) + block["start"]
            )
            yield batch.slice(i, 1).append_column(
                "separators", pa.array([separator_offsets], pa.list_(pa.int64()))
            )


def find_document_spans(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path, ordinal, start, n_tokens, terminated`` for each document in ``files`` (``path, length`` in bytes).

    ``ordinal`` and the token offset ``start`` are zero-based within each file. ``n_tokens`` excludes the
    separator, so consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false, and a truncated final token is ignored. Files are deduplicated by
    path; empty files and rows containing a null are skipped. ``dtype`` is the NumPy dtype of a token id.
    Executors read the files through Arrow, from a shared disk, HDFS or an object store.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"a block has at least one token, and the separator must fit {dtype}"
        )
    file_sizes = materialize(
        files.groupBy("path")
        .agg(expr(f"max(length) div {token_dtype.itemsize} AS file_tokens"))
        .filter("path IS NOT NULL AND file_tokens > 0")
    )
    # The rows are tiny but expensive to process, so set the partition count instead of relying on AQE.
    n_partitions = (file_sizes.agg(F.sum("file_tokens")).first()[0] or 0) // (
        _BLOCKS_PER_TASK * BLOCK_TOKENS
    )
    file_blocks = materialize(
        file_sizes.selectExpr(
            "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS start"
        )
        .selectExpr("*", f"least(start + {block_tokens}, file_tokens) AS stop")
        .repartition(
            max(n_partitions, files.sparkSession.sparkContext.defaultParallelism),
            "path",
            "start",
        )
        .mapInArrow(
            partial(_find_separators, separator=separator, dtype=token_dtype),
            "path string, file_tokens long, start long, stop long, separators array<long>",
        )
    )

    block_summaries = file_blocks.selectExpr(
        "path",
        "start",
        f"start div {block_tokens * _BLOCKS_PER_SLICE} AS slice",
        "size(separators) AS n_found",
        "try_element_at(separators, -1) AS last_found",
    )
    running_counts = materialize(
        with_running_sums(block_summaries, ["path"], ["start"], {"n_so_far": "n_found"})
    )
    prefix_scan = with_preceding_max(
        running_counts, ["path"], ["start"], col("last_found"), "carried"
    )

    has_unterminated_doc = "stop = file_tokens AND NOT last_found <=> file_tokens - 1"
    return (
        file_blocks.join(prefix_scan, ["path", "start"])
        .selectExpr(
            "*",
            f"if({has_unterminated_doc}, array_append(separators, file_tokens), separators) AS ends",
        )
        .selectExpr("*", "posexplode(ends) AS (n, ends_at)")
        .selectExpr("*", "coalesce(get(ends, n - 1), carried, -1) + 1 AS starts_at")
        .selectExpr(
            "path",
            "n_so_far - n_found + n AS ordinal",
            "starts_at AS start",
            "ends_at - starts_at AS n_tokens",
            "ends_at < file_tokens AS terminated",
        )
    )
