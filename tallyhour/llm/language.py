"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, plus
an escape cost for every longer context (method C, with exclusion). Counts are frozen after training, and a text
is assigned to the language that encodes it in the fewest bits.

An n-gram (``gram``) is a context followed by one byte, packed into an integer with that byte least significant.
N-grams are never pruned. Instead, trees too large for one task are partitioned into *branches* by the last context
byte. Encoding a byte needs only the root and one branch, so code lengths can be summed across branches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    zip_with,
)

from tallyhour.llm.batches import (
    CHUNK_BYTES,
    chunks,
    sanitize_utf8,
    apply_text_udf,
    broadcast_with_cloudpickle,
)
from tallyhour.llm.frames import evaluate_once, pack_row, unique_column_name, unpack_row
from tallyhour.llm.groups import skew_join_groups
from tallyhour.sources.scratch import materialize_and_clean_up, materialize

UNDETERMINED = "und"
MAX_ORDER = 6
# Maximum nodes per model partition: about 100 MB of memory per task.
PART_NODES = 3_000_000

# Matches any run of non-letters, unless it is already a single space.
_GAP = r"[^\pL\pM]{2,}|[^ \pL\pM]"


class _ContextLevel(NamedTuple):
    """Code lengths of the observed n-grams and escape costs for all contexts of one length."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Frozen statistics for one language, built from ``depth, gram, n`` rows for its root and any complete branches."""

    def __init__(self, nodes: pa.Table):
        self.levels: list[_ContextLevel] = []
        nodes = nodes.sort_by("gram")
        # The order -1 fallback is a uniform distribution over all bytes.
        parent_grams = np.arange(256)
        parent_counts = np.ones(256)
        parent_totals = np.full(256, 256)
        for depth in np.unique(nodes["depth"]).tolist():
            level = nodes.filter(pc.equal(nodes["depth"], depth))
            grams = level["gram"].to_numpy()
            counts = level["n"].to_numpy()
            contexts, first_idx, context_idx = np.unique(
                grams >> 8, return_index=True, return_inverse=True
            )
            totals = np.bincount(context_idx, counts + 1)
            suffix_idx = np.searchsorted(parent_grams, grams % 256 ** max(depth, 1))
            # Exclusion: after an escape, rule out the bytes seen in this context and renormalize the rest.
            suffix_totals = parent_totals[suffix_idx[first_idx]]
            remaining_mass = (
                suffix_totals - np.bincount(context_idx, parent_counts[suffix_idx])
            ) / suffix_totals
            escape_bits = -np.log2(np.bincount(context_idx) / totals / remaining_mass)
            self.levels.append(
                _ContextLevel(
                    grams, -np.log2(counts / totals[context_idx]), contexts, escape_bits
                )
            )
            parent_grams = grams
            parent_counts = counts
            parent_totals = totals[context_idx]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte given its context."""
        bits = np.full(len(grams), 8.0)
        for length, level in enumerate(self.levels, start=1):
            suffixes = grams & (256**length - 1)
            backoff_bits = bits + _lookup_sorted(
                level.contexts, level.escape_bits, suffixes >> 8, 0.0
            )
            bits = _lookup_sorted(level.grams, level.bits, suffixes, backoff_bits)
        return bits


def _lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[idx] == queries, values[idx], default)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model: the materialized ``nodes`` table of counts ``n`` by ``lang, depth, gram``, and sorted ``languages``."""

    order: int
    languages: list[str]
    nodes: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame) -> LanguageModel:
        """Build a model from a ``nodes`` table, such as one saved by an earlier run."""
        order, languages = nodes.agg(F.max("depth"), collect_set("lang")).first()
        return cls(order or 0, sorted(languages), nodes)

    def parts(self, part_nodes: int) -> list[dict[str, range]]:
        """Partition the model into per-language branch ranges. Only single-branch partitions can exceed ``part_nodes``."""
        branch_counts = (
            self.nodes.filter("depth > 0")
            .groupBy("lang", _branch_key())
            .count()
            .collect()
        )
        branch_sizes = Counter(
            {(language, branch): n for language, branch, n in branch_counts}
        )
        parts, part_size = [{}], 0
        for language in self.languages:
            for branch in range(256):
                branch_size = branch_sizes[language, branch]
                if part_size and branch_size and part_size + branch_size > part_nodes:
                    parts.append({})
                    part_size = 0
                parts[-1][language] = range(
                    parts[-1].get(language, [branch])[0], branch + 1
                )
                part_size += branch_size
        return parts


def _branch_key() -> Column:
    return expr("shiftright(gram, 8) & 255")


class _ModelPartScorer:
    """Scores texts against one model partition on the executors."""

    def __init__(self, model: LanguageModel, part: dict[str, range]):
        self._order = model.order
        self._n_languages = len(model.languages)
        node_filter = col("lang").isin(list(part))
        for language, branches in part.items():
            if len(branches) < 256:
                branch_filter = (col("depth") == 0) | _branch_key().between(
                    branches[0], branches[-1]
                )
                node_filter &= (col("lang") != language) | branch_filter
        nodes = model.nodes.filter(node_filter).toArrow()
        self._trees = [
            (
                model.languages.index(language),
                branches,
                ContextTree(nodes.filter(pc.equal(nodes["lang"], language))),
            )
            for language, branches in part.items()
        ]

    def code_lengths(self, texts: pa.Array) -> pa.Array:
        """Return this partition's contribution to each text's code length in each of the model's languages."""
        lengths = np.zeros((len(texts), self._n_languages))
        for grams, row_idx in _iter_ngrams(texts, self._order):
            encoded = pa.array(grams).dictionary_encode()
            distinct_grams = encoded.dictionary.to_numpy()
            gram_idx = encoded.indices.to_numpy()
            branch_keys = distinct_grams >> 8 & 255
            for lang_idx, branches, tree in self._trees:
                bits = np.where(
                    (branches.start <= branch_keys) & (branch_keys < branches.stop),
                    tree.bits(distinct_grams),
                    0,
                )
                lengths[:, lang_idx] += np.bincount(row_idx, bits[gram_idx], len(texts))
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self._n_languages, lengths.ravel()
        )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and the row index of its text, in chunks of bounded size.

    Case, digits and punctuation carry little signal about the language, so each text is normalized to lowercase
    words, each followed by one space, and left-padded with spaces as the initial context.
    """
    normalized = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(texts), _GAP, " "), " "
    )
    padded = [
        b" " * order + text + b" "
        for text in normalized.cast(pa.large_binary()).to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, padded)])
    data = np.frombuffer(b"".join(padded), np.uint8)
    for start in range(order, len(data), CHUNK_BYTES // 2):
        stop = min(start + CHUNK_BYTES // 2, len(data))
        grams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            grams <<= 8
            grams |= data[start - lag : stop - lag]
        row_idx = np.repeat(np.arange(len(texts)), np.diff(offsets.clip(start, stop)))
        valid_mask = np.arange(start, stop) >= (offsets + order)[row_idx]
        yield grams[valid_mask], row_idx[valid_mask]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for grams, _ in _iter_ngrams(texts, order):
                    distinct_grams, counts = pc.value_counts(grams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": distinct_grams,
                            "n": counts,
                        }
                    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def train_language_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model by counting all contexts of up to ``order`` bytes in each full ``text``.

    Rows with a null ``lang`` or no letters are skipped, and duplicate rows are counted each time. Empty input
    produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    nodes = (
        docs.filter(col("lang").isNotNull() & _has_letter())
        .select("lang", sanitize_utf8())
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy(
            "lang", "depth", expr("gram & (shiftleft(256L, 8 * depth) - 1) AS gram")
        )
        .agg(F.sum("n").alias("n"))
    )
    return LanguageModel.of(materialize(nodes))


def _compute_code_lengths(model: LanguageModel, part: dict[str, range]) -> Column:
    broadcast_scorer = broadcast_with_cloudpickle(
        model.nodes.sparkSession, _ModelPartScorer(model, part)
    )
    return apply_text_udf(
        lambda texts: broadcast_scorer.value.code_lengths(texts), "array<double>"
    )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


@materialize_and_clean_up
def _compute_code_lengths_multipass(
    docs: DataFrame, model: LanguageModel, parts: list[dict[str, range]]
) -> DataFrame:
    """Return ``digest, copies, bits`` for each distinct text, scanning the texts once per model partition."""
    part_dfs = (
        docs.select(_text_digest(), _compute_code_lengths(model, part).alias("bits"))
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            struct(lit(i).alias("part"), F.min("bits").alias("bits")).alias("share"),
        )
        for i, part in enumerate(parts)
    )
    total_bits = aggregate(
        array_sort(collect_list("share"))["bits"],
        array_repeat(lit(0.0), len(model.languages)),
        lambda acc, part_bits: zip_with(acc, part_bits, lambda x, y: x + y),
    )
    partial_lengths = reduce(DataFrame.union, map(materialize, part_dfs))
    return partial_lengths.groupBy("digest").agg(
        F.max("copies").alias("copies"), total_bits.alias("bits")
    )


def with_code_lengths(
    docs: DataFrame,
    model: LanguageModel,
    name: str = "bits",
    part_nodes: int = PART_NODES,
) -> DataFrame:
    """Add the exact code length in bits of each full ``text`` per model language. Null text is treated as empty.

    The trees are broadcast in partitions of at most ``part_nodes`` nodes, and a task holds one at a time. A single
    partition needs no shuffle. With several, the texts are scanned once per partition and the sums are joined back.
    """
    parts = model.parts(part_nodes)
    if len(parts) == 1:
        return docs.withColumn(
            name, evaluate_once(_compute_code_lengths(model, parts[0]))
        )
    joined = skew_join_groups(
        docs.select(pack_row(), _text_digest()),
        _compute_code_lengths_multipass(docs, model, parts),
        "digest",
        "copies",
    )
    return unpack_row(joined.select("row", col("bits").alias(name)), name)


def identify_languages(
    docs: DataFrame, model: LanguageModel, part_nodes: int = PART_NODES
) -> DataFrame:
    """Add ``lang_pred`` for each full ``text`` and its posterior probability ``score`` under a uniform prior.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first by name. Empty input returns an empty result.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    bits_col = unique_column_name(docs, "bits")
    bits = col(bits_col)
    min_bits = array_min(bits_col)
    best_language = element_at(
        lit(model.languages), array_position(bits, min_bits).cast("int")
    )
    normalizer = aggregate(
        bits, lit(0.0), lambda acc, lang_bits: acc + F.pow(2.0, min_bits - lang_bits)
    )
    prediction_cols = {
        "lang_pred": when(_has_letter(), best_language).otherwise(UNDETERMINED),
        "score": when(_has_letter(), 1 / normalizer).otherwise(0.0),
    }
    return (
        with_code_lengths(docs, model, bits_col, part_nodes)
        .withColumns(prediction_cols)
        .drop(bits_col)
    )
