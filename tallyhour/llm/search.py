"""Exact BM25 ranking in integer arithmetic, over a document-partitioned, impact-sorted inverted index.

Each task indexes its input documents in size-bounded *shards*, so very frequent terms cause no data skew. Within a
shard, each posting list is sorted by *impact*: the document-dependent part of BM25. Queries are broadcast in blocks,
``nra`` scans each shard's posting lists in descending impact order, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallyhour.llm.batches import (
    blocks,
    chunks,
    sanitize_utf8,
    lengths_to_offsets,
    apply_text_udf,
    broadcast_with_cloudpickle,
)
from tallyhour.llm.nra import Postings, top_k_documents
from tallyhour.operators import broadcasts
from tallyhour.sources.scratch import materialize_and_clean_up, materialize

SHARD_BYTES = 32 * 1024 * 1024
BLOCK_TERMS = 200_000

# Impacts are fixed-point values scaled by 10**6, and document numbers are local to their shard.
_IMPACT_BITS, _DOC_BITS = 20, 16
_DOC, _IMPACT = np.dtype("<u2"), np.dtype("<i4")
_INDEX_SCHEMA = "shard long, term string, n_docs int, docs binary, impacts binary, doc_ids array<long>"
_POSTINGS_PER_TASK = 4_000_000
_MERGE_FAN_IN = 64

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def _terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into a list of terms, or null if it has none."""
    normalized = [
        text.translate(_BYTE_NORMALIZATION_TABLE).strip() or None
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )


def _count_terms(texts: pa.Array) -> pa.Array:
    return _terms(texts).value_lengths()


def _index_shard(
    rows: pa.Table, n_docs: int, n_terms: int, k1_tenths: int, b_percent: int
) -> pa.Table:
    # Number documents in doc_id order so that search can break ties without looking up the ids.
    id_order = pc.array_sort_indices(rows["doc_id"]).to_numpy()
    local_ids, doc_lengths, posting_terms, posting_docs, term_freqs = (
        np.argsort(id_order),
        [],
        [],
        [],
        [],
    )
    for texts in (chunk for batch in rows["text"].chunks for chunk in chunks(batch)):
        terms = _terms(texts)
        encoded = terms.flatten().dictionary_encode()
        token_docs = local_ids[
            len(doc_lengths) + terms.value_parent_indices().to_numpy()
        ]
        pairs, counts = np.unique(
            encoded.indices.to_numpy().astype(np.int64) << _DOC_BITS | token_docs,
            return_counts=True,
        )
        posting_terms.append(
            pa.DictionaryArray.from_arrays(
                (pairs >> _DOC_BITS).astype(np.int32), encoded.dictionary
            )
        )
        posting_docs.append(pairs.astype(_DOC))
        term_freqs.append(counts.astype(np.int32))
        doc_lengths += terms.value_lengths().fill_null(0).to_pylist()

    length_norms = np.array(
        [
            k1_tenths * (100 - b_percent + b_percent * n * n_docs // n_terms)
            for n in doc_lengths
        ]
    )[id_order]
    posting_terms = pa.chunked_array(posting_terms).unify_dictionaries()

    def build_sort_keys(
        encoded: pa.DictionaryArray, docs: np.ndarray, tf: np.ndarray
    ) -> np.ndarray:
        tf = tf.astype(np.int64)
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        inverted_impacts = (
            2**_IMPACT_BITS - 1 - 10**9 * tf // (1000 * tf + length_norms[docs])
        )
        return (term_ids << _IMPACT_BITS | inverted_impacts) << _DOC_BITS | docs

    keys = np.concatenate(
        list(map(build_sort_keys, posting_terms.chunks, posting_docs, term_freqs))
    )
    keys.sort()
    vocabulary = posting_terms.chunk(0).dictionary
    term_offsets = np.searchsorted(
        keys, np.arange(len(vocabulary) + 1) << (_IMPACT_BITS + _DOC_BITS)
    )

    def pack_by_term(values: np.ndarray) -> pa.Array:
        byte_offsets = pa.py_buffer((term_offsets * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(), len(vocabulary), [None, byte_offsets, pa.py_buffer(values)]
        )

    posting_lists = {
        "term": vocabulary,
        "n_docs": np.diff(term_offsets).astype(np.int32),
        "docs": pack_by_term(keys.astype(_DOC)),
        "impacts": pack_by_term(
            ~(keys >> _DOC_BITS).astype(_IMPACT) & (2**_IMPACT_BITS - 1)
        ),
    }
    doc_ids = pa.ListArray.from_arrays(
        [0, len(rows)], rows["doc_id"].take(id_order).combine_chunks()
    )
    header = {
        "term": [""],
        "n_docs": pa.array([np.count_nonzero(doc_lengths)], pa.int32()),
        "doc_ids": doc_ids,
    }
    return pa.concat_tables(
        [pa.table(posting_lists), pa.table(header)], promote_options="default"
    )


def build_index(
    docs: DataFrame,
    k1_tenths: int = 8,
    b_percent: int = 75,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build an inverted index of each full ``text`` by ``doc_id``, without a shuffle. It can be persisted as is.

    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased. In a corpus of ``N`` documents and
    ``L`` total terms, a term that occurs ``tf`` times in a document of length ``n`` has the impact
    ``10**9 * tf // (1000 * tf + k1_tenths * m)``, where ``m`` is ``100 - b_percent + b_percent * n * N // L``.

    The index has one row per ``shard`` and ``term``, with the packed ``docs`` and ``impacts`` of its ``n_docs``
    documents. Each shard also has a header row with an empty term, which maps shard-local document numbers to
    ``doc_ids`` and counts the documents with at least one term. Documents without terms, such as null texts, do
    not affect scores and never match. Every input row is a document, including duplicates and rows with a null
    id. Empty input produces an empty index.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1 must not be negative, and b lies between 0 and 100 percent"
        )
    doc_lengths = docs.select(apply_text_udf(_count_terms, "int").alias("n"))
    n_docs, n_terms = doc_lengths.agg(count("n"), F.sum("n")).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = blocks(
            batches, shard_bytes, row_bytes=math.ceil(shard_bytes / 2**_DOC_BITS)
        )
        for shard_id, rows in enumerate(
            shards, start=TaskContext.get().partitionId() << 32
        ):
            shard_index = _index_shard(rows, n_docs, n_terms or 1, k1_tenths, b_percent)
            yield from shard_index.add_column(
                0, "shard", pa.repeat(shard_id, len(shard_index))
            ).to_batches(10_000)

    return docs.select(col("doc_id").cast("long"), sanitize_utf8()).mapInArrow(
        index_partition, _INDEX_SCHEMA
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard. The input must be sorted by shard."""

    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    for _, shard_batches in groupby(
        split_by_shard(), key=lambda batch: batch["shard"][0].as_py()
    ):
        yield pa.Table.from_batches(shard_batches)


def _search_shards(
    batches: Iterator[pa.RecordBatch], block: Broadcast, top: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits in a partition. Hits from earlier shards set the minimum score for later ones."""
    query_terms = block.value
    query_ids, query_offsets = np.unique(
        query_terms["query"].to_numpy(), return_index=True
    )
    term_slices = [
        slice(start, stop)
        for start, stop in pairwise([*query_offsets, len(query_terms)])
    ]
    weights = query_terms["weight"].to_numpy()
    top_hits = [[] for _ in query_ids]
    for shard in _iter_shards(batches):
        doc_ids, posting_lists = shard["doc_ids"][0].as_py(), shard[1:]
        docs, impacts = (
            b"".join(posting_lists[name].to_pylist()) for name in ("docs", "impacts")
        )
        postings = Postings(
            len(doc_ids), np.frombuffer(docs, _DOC), np.frombuffer(impacts, _IMPACT)
        )
        # Terms missing from the shard map to an empty posting list appended at the end.
        offsets = lengths_to_offsets(np.append(posting_lists["n_docs"].to_numpy(), 0))
        term_indices = (
            pc.index_in(query_terms["term"], posting_lists["term"])
            .fill_null(len(posting_lists))
            .to_numpy()
        )
        starts = offsets[term_indices]
        stops = offsets[term_indices + 1]
        for term_slice, hits in zip(term_slices, top_hits):
            min_score = hits[-1][0] if len(hits) == top else 1
            ranking = top_k_documents(
                postings,
                starts[term_slice],
                stops[term_slice],
                weights[term_slice],
                top,
                min_score,
            )
            hits += zip(ranking.scores.tolist(), (doc_ids[doc] for doc in ranking.docs))
            hits[:] = sorted(hits, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[
                :top
            ]
    schema = pa.schema(dict.fromkeys(["query", "score", "doc_id"], pa.int64()))
    if rows := [
        (query_id, *hit) for query_id, hits in zip(query_ids, top_hits) for hit in hits
    ]:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _top_k_hits(hits: DataFrame, top: int, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(desc("score"), asc_nulls_last("doc_id"))
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= top)


@materialize_and_clean_up
def search(
    index: DataFrame, queries: DataFrame, top: int = 10, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the ``top`` documents of each of ``queries`` (``item_id, text``).

    The score is the sum of ``impact * floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` over the query's terms,
    including repeats, where ``df`` is the term's document frequency. Only positive scores are returned, so a query
    with no indexed terms produces no rows, and neither does an empty index or query table. Ties are broken by
    ascending ``doc_id``, nulls last. Queries are deduplicated on id and text; each distinct query is ranked
    separately, even if its id is null.

    The ``index`` is scanned once. Queries are broadcast in blocks of about ``block_terms`` terms, and each block
    shuffles only the posting lists of its own terms.
    """
    if top < 1:
        raise ValueError("ask for at least one document")
    spark = index.sparkSession
    unique_queries = (
        queries.select("item_id", "text")
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    unique_queries = materialize(
        unique_queries.select(
            "item_id", "query", apply_text_udf(_terms, "array<string>").alias("terms")
        )
    )
    term_counts = (
        unique_queries.select("query", explode("terms").alias("term"))
        .groupBy("query", "term")
        .count()
    )

    def filter_by_terms(index_rows: DataFrame, terms: DataFrame) -> DataFrame:
        terms_with_header = (
            terms.select("term").union(spark.sql("SELECT ''")).distinct()
        )
        return index_rows.join(
            broadcasts.counted(terms_with_header), "term", "left_semi"
        )

    posting_lists = materialize(filter_by_terms(index, term_counts))
    n_docs, n_postings = posting_lists.selectExpr(
        "sum(n_docs) FILTER (WHERE term = '')", "sum(n_docs)"
    ).first()
    idf = floor(1000 * ln((2.0 * (n_docs or 0) + 2) / (2 * F.sum("n_docs") + 1))).alias(
        "rarity"
    )
    term_weights = materialize(
        term_counts.join(posting_lists.groupBy("term").agg(idf), "term")
        .selectExpr("query", "term", "count * rarity AS weight")
        .filter("weight > 0")
    )

    n_blocks = max(1, math.ceil(term_weights.count() / block_terms))
    # Posting lists are expensive to process for their size, so set the partition count instead of relying on AQE.
    n_partitions = max(
        (n_postings or 0) // _POSTINGS_PER_TASK, spark.sparkContext.defaultParallelism
    )

    def search_block(block_id: int) -> DataFrame:
        terms = term_weights.filter(pmod(xxhash64("query"), lit(n_blocks)) == block_id)
        block = broadcast_with_cloudpickle(spark, terms.toArrow().sort_by("query"))
        shards = (
            filter_by_terms(posting_lists, terms)
            .repartition(n_partitions, "shard")
            .sortWithinPartitions("shard", "term")
        )
        hits = shards.mapInArrow(
            partial(_search_shards, block=block, top=top),
            "query long, score long, doc_id long",
        )
        hits = materialize(hits.withColumn("way", spark_partition_id() % _MERGE_FAN_IN))
        block.destroy()
        return hits

    hits = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    ranked = _top_k_hits(_top_k_hits(hits, top, "query", "way"), top, "query")
    return ranked.join(unique_queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )
