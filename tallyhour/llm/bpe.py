"""Distributed byte-level BPE that encodes each distinct word in the corpus once.

1. Texts are exploded into pre-tokens, here called words, with their positions. Each *block* of texts is
   dictionary-encoded into its distinct words and a *layout*: the index of the word at each position.
2. The words of all blocks are hash-partitioned, so that all occurrences of a word land in the same *bucket*,
   where it is encoded. Each block emits a word at most once, so frequent words do not become hot keys.
3. The token ids are joined back to the layouts by block, and restored to position order.

One row per word would shuffle several times the size of the corpus. Instead, the payload for each (block, bucket)
pair is packed into a single compressed row, as is each layout.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from xxhash import xxh3_64_intdigest, xxh3_128

from tallyhour.llm.batches import (
    blocks,
    chunks,
    flatten_texts,
    sanitize_utf8,
    lengths_to_offsets,
    broadcast_with_cloudpickle,
)
from tallyhour.llm.vocabulary import Vocabulary

BLOCK_BYTES = 16 * 1024 * 1024

# Cache limit per bucket: over a million typical words, but fewer in scripts where a word is a whole clause.
_CACHE_MAX_BYTES = 192 * 1024 * 1024
# Python's memory overhead for a dict entry with two byte strings.
_CACHE_ENTRY_BYTES = 130
_ROWS_PER_BATCH = 500

_BUCKET_PAYLOAD_SCHEMA = "block string, bucket int, lengths binary, content binary"
_LAYOUT_SCHEMA = (
    "block string, doc_ids array<long>, n_words binary, word_at binary, buckets binary"
)


def _compress_uint32(values: np.ndarray | Sequence[int]) -> bytes:
    """Compress uint32 values after byte-shuffling them: all lowest bytes first, then all the next, and so on."""
    return zstandard.compress(
        np.asarray(values).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
        .ravel()
    )


class _WordBlock:
    """A block's distinct ``words``, their hash ``buckets``, and the word index at each position (``word_at``)."""

    def __init__(
        self, rows: pa.Table, block_index: int, vocabulary: Vocabulary, n_buckets: int
    ):
        pre_tokens = [
            vocabulary.pre_tokens(texts)
            for batch in rows["text"].chunks
            for texts in chunks(batch)
        ]
        dict_encoded = pa.concat_arrays(
            [words.values for words in pre_tokens]
        ).dictionary_encode()
        self.doc_ids = rows["doc_id"]
        self.n_words = np.concatenate(
            [words.value_lengths().to_numpy() for words in pre_tokens]
        )
        self.words = dict_encoded.dictionary.cast(pa.large_binary())
        self.word_at = dict_encoded.indices.to_numpy()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, self.words.to_numpy(zero_copy_only=False)), np.uint64
        )
        self.buckets = (hashes % n_buckets).astype(np.int32)
        # The join key includes a checksum of the words, so a layout is never matched with ids for different words.
        self.name = f"{TaskContext.get().partitionId()}-{block_index}-{xxh3_128(hashes).hexdigest()}"

    def parcels(self) -> Iterator[pa.RecordBatch]:
        """Yield a batch with one row of compressed words per non-empty bucket."""
        bucket_order = np.argsort(self.buckets, kind="stable")
        buckets, bucket_starts = np.unique(
            self.buckets[bucket_order], return_index=True
        )
        data, offsets = flatten_texts(self.words.take(bucket_order))
        if spans := [
            offsets[start : end + 1]
            for start, end in pairwise([*bucket_starts, len(bucket_order)])
        ]:
            yield pa.record_batch(
                {
                    "block": [self.name] * len(spans),
                    "bucket": buckets,
                    "lengths": [_compress_uint32(np.diff(span)) for span in spans],
                    "content": [
                        zstandard.compress(data[span[0] : span[-1]]) for span in spans
                    ],
                }
            )

    def layout(self) -> Iterator[pa.RecordBatch]:
        """Yield the layout row. Words are indexed by first occurrence, so a first occurrence is just stored as 0."""
        is_first_occurrence = (
            np.diff(np.maximum.accumulate(self.word_at), prepend=np.int32(-1)) > 0
        )
        arrays = {
            "n_words": self.n_words,
            "word_at": np.where(is_first_occurrence, 0, self.word_at + 1),
            "buckets": self.buckets,
        }
        doc_ids = pa.ListArray.from_arrays(
            [0, len(self.doc_ids)], self.doc_ids.combine_chunks()
        )
        compressed = {
            name: [_compress_uint32(values)] for name, values in arrays.items()
        }
        yield pa.record_batch({"block": [self.name], "doc_ids": doc_ids} | compressed)


class _WordEncodingCache(dict):
    """Cache of packed token ids by word, encoded on a miss. Cleared entirely once it exceeds ``max_bytes``."""

    def __init__(self, vocabulary: Vocabulary, max_bytes: int):
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self._n_bytes = 0

    def __missing__(self, word: bytes) -> bytes:
        if self._n_bytes > self._max_bytes:
            self.clear()
            self._n_bytes = 0
        ids = self._vocabulary.encode_word(word.decode())
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        self._n_bytes += len(word) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


def _encode_bucket(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each payload of words into a payload of token ids."""
    cache = _WordEncodingCache(vocabulary.value, _CACHE_MAX_BYTES)
    for batch in batches:
        lengths, contents = [], []
        for payload in batch.to_pylist():
            words, offsets = (
                zstandard.decompress(payload["content"]),
                lengths_to_offsets(_decompress_uint32(payload["lengths"])).tolist(),
            )
            encoded = [cache[words[start:stop]] for start, stop in pairwise(offsets)]
            lengths.append(_compress_uint32([len(ids) // 4 for ids in encoded]))
            contents.append(zstandard.compress(b"".join(encoded)))
        yield pa.record_batch(
            [batch["block"], batch["bucket"], lengths, contents], schema=batch.schema
        )


def _reassemble_block(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    """Rebuild ``doc_id, ids`` for one block from its layout and the token id payloads in ``answers``."""
    buckets = (
        _decompress_uint32(layouts["buckets"][0].as_py()) if len(layouts) == 1 else None
    )
    answers = answers.sort_by("bucket").to_pylist()
    if buckets is None or np.unique(buckets).tolist() != [
        payload["bucket"] for payload in answers
    ]:
        raise RuntimeError(
            "the texts changed between two readings; store them before encoding them"
        )

    lengths = np.concatenate(
        [
            np.zeros(0, np.int64),
            *(_decompress_uint32(payload["lengths"]) for payload in answers),
        ]
    )
    ids = np.frombuffer(
        b"".join(zstandard.decompress(payload["content"]) for payload in answers), "<i4"
    )
    inverse_bucket_order = np.argsort(np.argsort(buckets, kind="stable"))
    ids_by_word = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        inverse_bucket_order
    )

    word_codes = _decompress_uint32(layouts["word_at"][0].as_py())
    word_indices = (
        np.where(
            word_codes == 0, np.cumsum(word_codes == 0, dtype=np.uint32), word_codes
        )
        - 1
    )
    ids_by_position = ids_by_word.take(word_indices)
    doc_offsets = ids_by_position.offsets.take(
        lengths_to_offsets(_decompress_uint32(layouts["n_words"][0].as_py()))
    )
    columns = {
        "doc_id": layouts["doc_ids"][0].values,
        "ids": pa.ListArray.from_arrays(doc_offsets, ids_by_position.values),
    }
    return pa.Table.from_batches(pa.table(columns).to_batches(_ROWS_PER_BATCH))


def _cogroup_layouts_with_ids(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int, n_buckets: int | None
) -> PandasCogroupedOps:
    """Cogroup each block's layout with the token ids of its words from every bucket."""
    spark = docs.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary_bc = broadcast_with_cloudpickle(spark, vocabulary)
    # Sort so that a partition yields the same blocks if it is recomputed after an executor is lost.
    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_utf8()
    ).sortWithinPartitions("doc_id", "text")

    def map_blocks(
        to_batches: Callable[[_WordBlock], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, rows in enumerate(blocks(batches, block_bytes)):
                yield from to_batches(
                    _WordBlock(rows, block_index, vocabulary_bc.value, n_buckets)
                )

        return texts_df.mapInArrow(process_partition, schema)

    words_df = map_blocks(_WordBlock.parcels, _BUCKET_PAYLOAD_SCHEMA).repartitionById(
        n_buckets, "bucket"
    )
    token_ids_df = words_df.mapInArrow(
        partial(_encode_bucket, vocabulary=vocabulary_bc), _BUCKET_PAYLOAD_SCHEMA
    )
    return (
        map_blocks(_WordBlock.layout, _LAYOUT_SCHEMA)
        .groupBy("block")
        .cogroup(token_ids_df.groupBy("block"))
    )


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(
        pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, unknown_id)), ids, unknown_id
        )
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _ids_to_bytes(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    return pa.array(
        [ids[start:stop].tobytes() for start, stop in pairwise(offsets)], pa.binary()
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    n_buckets: int | None = None,
) -> DataFrame:
    """Tokenize every row, including duplicates and null document ids, and return only ``doc_id, ids``.

    The ids match tiktoken's output for the whole ``text`` without special tokens. Null or empty text has no ids,
    invalid UTF-8 bytes are encoded as U+FFFD, and empty input gives empty output. Encoding runs in ``n_buckets``
    tasks, by default the number of shuffle partitions. A task whose distinct words exceed its cache limit
    re-encodes some of them, with the same result.

    The input is scanned twice, once for words and once for layouts, so that the layouts are shuffled only once.
    An error is raised if the two scans differ.
    """
    cogrouped = _cogroup_layouts_with_ids(docs, vocabulary, block_bytes, n_buckets)
    return cogrouped.applyInArrow(_reassemble_block, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes for each row's ``ids``. These may be invalid UTF-8 if the ids were truncated.

    The token lookup table is only as large as the vocabulary, so it is broadcast to avoid a shuffle. An empty list
    decodes to empty bytes, and the result is null if the list is null or has a null or unknown id. Empty input
    gives empty output.
    """
    token_bytes_bc = broadcast_with_cloudpickle(
        encoded_df.sparkSession, vocabulary.token_bytes
    )

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, token_bytes_bc.value)

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    n_buckets: int | None = None,
) -> DataFrame:
    """Return ``doc_id, id_bytes, decoded``, matching ``encode`` followed by ``decode``, including edge cases.

    ``id_bytes`` holds the ids as little-endian uint32 values. Reassembly and decoding run in the same function,
    so a task needs one Python worker instead of two chained ones, and the ids pass through the JVM only once.
    """
    token_bytes_bc = broadcast_with_cloudpickle(
        docs.sparkSession, vocabulary.token_bytes
    )

    def reassemble_and_decode(layouts: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "id_bytes": _ids_to_bytes(ids),
                    "decoded": _decode_token_ids(ids, token_bytes_bc.value),
                }
            )
            for doc_ids, ids in (
                batch.columns
                for batch in _reassemble_block(layouts, answers).to_batches()
            )
        )

    cogrouped = _cogroup_layouts_with_ids(docs, vocabulary, block_bytes, n_buckets)
    return cogrouped.applyInArrow(
        reassemble_and_decode, "doc_id long, id_bytes binary, decoded binary"
    )
