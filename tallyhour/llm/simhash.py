"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``d`` share a variant within ``ceil(d / 2)`` bits of both. Each
distinct fingerprint therefore emits all its variants, and fingerprints that share a variant are compared.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from tallyhour.llm.batches import apply_text_udf
from tallyhour.llm.frames import document_key, evaluate_once, pack_row, unpack_row
from tallyhour.llm.groups import skew_join_groups, with_component_ids
from tallyhour.llm.sieve import BloomFilter
from tallyhour.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_FINGERPRINT_BITS = 64
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_hashes).tobytes(), "little", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            _compute_fingerprint(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        ],
        pa.int64(),
    )


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts without words get the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``node, neighbour`` edges connecting all distinct ``node`` fingerprints within ``max_distance`` bits.

    The number of fingerprints per variant is bounded by the number of variants per fingerprint: 65 for a
    distance of 1 or 2, and 2,081 for 3 or 4. Each is compared only with the fingerprint closest to the variant,
    which is within ``max_distance`` of both ends of any pair that has the variant as its midpoint. Connected
    components are therefore complete even though not every pair is emitted.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("ball hashing is practical for distances of 0 to 4 bits")
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    # The input is tiny compared with the exploded variants, so its size must not determine the partition count.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variant_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(node ^ variant)"), "node"
    )
    return (
        nodes.repartition(n_partitions, "node")
        .selectExpr("node", f"explode(array({mask_literals})) AS flip")
        .selectExpr("node", "node ^ flip AS variant")
        .select("node", first("node").over(variant_window).alias("neighbour"))
        .filter(expr("bit_count(node ^ neighbour)").between(1, max_distance))
        .distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_columns: Column
) -> DataFrame:
    fingerprints = materialize(
        docs.select(
            "doc_id", simhash_fingerprint(shingle_words).alias("node"), *extra_columns
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    groups = with_component_ids(nodes, link_similar_fingerprints(nodes, max_distance))
    return skew_join_groups(fingerprints, groups, "node", "copies")


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id, fingerprint, component_id`` for every input row, including duplicate rows.

    ``component_id`` is the smallest ``doc_id`` in the connected component of similar fingerprints, and is null
    only if all its ids are null. Texts without words share the fingerprint 0 and therefore a component. Empty
    input produces an empty result.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: one with the smallest ``doc_id``, nulls last.

    Rows are selected by id. A Bloom filter then lets nearly all rows without duplicates bypass the shuffle, so
    few texts other than the duplicates are shuffled. Empty input produces an empty result.
    """
    first_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias("key")
    grouped = materialize(
        _assign_duplicate_groups(
            docs, shingle_words, max_distance, document_key().alias("key")
        )
    )
    retained_keys = materialize(
        grouped.groupBy("component").agg(first_key).select("key")
    )
    candidate_hashes = grouped.filter(
        "copies > 1 OR (doc_id = component_id) IS NOT TRUE"
    ).select(xxhash64("key").alias("hash"))
    packed_rows = docs.select(document_key().alias("key"), pack_row()).withColumn(
        "hash", evaluate_once(xxhash64("key"))
    )
    candidates, non_candidates = BloomFilter(candidate_hashes, "hash").split(
        packed_rows
    )
    # Identical rows are deduplicated map-side before the shuffle, and the join reuses that partitioning.
    return unpack_row(
        non_candidates.unionByName(
            candidates.dropDuplicates(["key"]).join(retained_keys, "key")
        )
    )
