"""Scores documents by cross-entropy difference (Moore and Lewis, 2010): lower means closer to the target.

Two bigram models are estimated, a target model on the target documents and a background model on all documents.
They share a vocabulary and smoothing, and the background counts are scaled to the size of the target, as if the
background had been downsampled. With ``c`` for scaled counts, each model is::

    P(word | context) = (c(context, word) + prior * P(word)) / (c(context) + prior)
    P(word) = (c(word) + 1) / (c(all words) + size of the vocabulary)

Each token is excluded from its own bigram and context counts (leave-one-out), so rare bigrams do not predict themselves.

Neither the vocabulary nor the bigrams are pruned. The target's most frequent (*listed*) words get small ids by
rank, and their counts are broadcast. All other (*unlisted*) words are keyed by a negative hash and looked up in a join.
Common bigrams are a small set of hot keys, so they are counted with a partial aggregation and broadcast. The rest
are counted in a single shuffle, in which no key can hold more than ``1 / common_words`` of the tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    rint,
)
from xxhash import xxh64_intdigest

from tallyhour.llm.batches import chunks, sanitize_utf8, apply_text_udf
from tallyhour.llm.groups import skew_join_groups
from tallyhour.operators import broadcasts
from tallyhour.sources.scratch import materialize_and_clean_up, materialize

# Reserved ids for out-of-vocabulary words and for the boundary token before and after each text.
_UNKNOWN, _BOUNDARY = 0, 1
_FIRST_WORD_ID = 2

# Minimum count in the target for a word to enter the vocabulary. Rarer words are used to estimate the unknown word.
_MIN_WORD_COUNT = 2

_ENCODED_SCHEMA = "ids array<int>, places array<int>, hashes array<long>"
_BIGRAM_COLUMNS = ["context", "word"]
_BOTH_FREQUENT_SQL = "(context >= 0 AND word >= 0)"

# Losses are summed in fixed point (millionths of a bit) so that totals do not depend on row order.
_FIXED_POINT_SCALE = 1e6


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric tokens, returning null for a text with none."""
    normalized = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^ \pL\pM\pN]+", " ")
    )
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.chunked_array(
            [_tokenize(texts).flatten() for texts in chunks(batch["text"])]
        )
        yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "n"])


def _get_frequent_words(target_df: DataFrame, max_words: int) -> pa.Array:
    """Return up to ``max_words`` vocabulary words, most frequent first."""
    partial_counts = target_df.select(sanitize_utf8()).mapInArrow(
        _count_words, "word string, n long"
    )
    vocabulary = (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= _MIN_WORD_COUNT)
    )
    return (
        vocabulary.orderBy(desc("n"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .combine_chunks()
    )


def _encode_texts(texts: pa.Array, listed: pa.Array) -> pa.Array:
    """Encode each text as ``ids``. Unlisted words, at positions ``places``, get a negative index into ``hashes``."""
    words = _tokenize(texts)
    offsets = words.offsets.to_numpy()
    ranks = pc.index_in(words.values, listed).fill_null(-1).to_numpy()
    unlisted_indices = np.flatnonzero(ranks < 0)
    unlisted_bytes = (
        words.values.take(unlisted_indices)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = (
        np.fromiter(map(xxh64_intdigest, unlisted_bytes), np.uint64).view(np.int64)
        | np.iinfo(np.int64).min
    )

    unlisted_offsets = np.searchsorted(unlisted_indices, offsets)
    ids = ranks + _FIRST_WORD_ID
    ids[unlisted_indices] = np.arange(len(unlisted_indices)) - np.repeat(
        unlisted_offsets[1:], np.diff(unlisted_offsets)
    )
    positions = (
        unlisted_indices - np.repeat(offsets[:-1], np.diff(unlisted_offsets))
    ).astype(np.int32)
    columns = map(
        pa.ListArray.from_arrays,
        (offsets, unlisted_offsets, unlisted_offsets),
        (ids, positions, hashes),
    )
    return pa.StructArray.from_arrays(list(columns), ["ids", "places", "hashes"])


def _encode_documents(df: DataFrame, listed: pa.Array) -> DataFrame:
    """Materialize ``doc_id, in_target, ids, places, hashes``, appending a boundary token to each text."""
    ids_sql = f"concat(text.ids, array({_BOUNDARY})) AS ids"
    encoded = df.withColumn(
        "text", apply_text_udf(partial(_encode_texts, listed=listed), _ENCODED_SCHEMA)
    )
    return materialize(
        encoded.selectExpr("doc_id", "in_target", ids_sql, "text.places", "text.hashes")
    )


def _explode_bigrams(encoded: DataFrame, positions_sql: str) -> DataFrame:
    """Explode each text into one row per position in ``positions_sql``, with its ``context`` and ``word``."""
    return encoded.withColumn("position", explode(expr(positions_sql))).selectExpr(
        "*",
        f"coalesce(get(ids, position - 1), {_BOUNDARY}) AS context",
        "ids[position] AS word",
    )


def _build_count_aggregates(suffix: str) -> dict[str, Column]:
    return {
        f"target_{suffix}": count_if("in_target"),
        f"background_{suffix}": F.count("*"),
    }


def _count_by_key(tokens: DataFrame, key_cols: list[str], suffix: str) -> DataFrame:
    return materialize(
        tokens.groupBy(key_cols).agg(
            *(
                count.alias(name)
                for name, count in _build_count_aggregates(suffix).items()
            )
        )
    )


@materialize_and_clean_up
def _look_up_rare_words(encoded: DataFrame) -> DataFrame:
    """Return the bigrams with an unlisted word, adding its counts and resolving it to its hash or the unknown id."""
    tokens = _explode_bigrams(
        encoded, "array_union(places, transform(places, place -> place + 1))"
    )
    hash_exprs = (
        f"if({col_name} < 0, element_at(hashes, {col_name}), {col_name}) AS {col_name}"
        for col_name in _BIGRAM_COLUMNS
    )
    bigrams = materialize(tokens.selectExpr("doc_id", "in_target", *hash_exprs))
    word_counts = _count_by_key(bigrams.filter("word < 0"), ["word"], "word")

    def join_counts(df: DataFrame, col_name: str) -> DataFrame:
        target_col, background_col = _build_count_aggregates(f"unlisted_{col_name}")
        joined = skew_join_groups(
            df.filter(f"{col_name} < 0"),
            word_counts.toDF(col_name, target_col, background_col),
            col_name,
            background_col,
        )
        resolved = joined.withColumn(
            col_name,
            expr(f"if({target_col} >= {_MIN_WORD_COUNT}, {col_name}, {_UNKNOWN})"),
        )
        return resolved.unionByName(
            df.filter(f"{col_name} >= 0"), allowMissingColumns=True
        )

    return join_counts(materialize(join_counts(bigrams, "context")), "word")


def _count_ids(
    batches: Iterator[pa.RecordBatch], n_listed: int
) -> Iterator[pa.RecordBatch]:
    target_counts, background_counts = np.zeros((2, n_listed), np.int64)
    for batch in batches:
        for counts, id_lists in (
            (target_counts, batch["ids"].filter(batch["in_target"])),
            (background_counts, batch["ids"]),
        ):
            ids = id_lists.flatten().to_numpy()
            counts += np.bincount(ids[ids >= 0], minlength=n_listed)
    seen_ids = np.flatnonzero(background_counts)
    yield pa.record_batch(
        {
            "word": seen_ids,
            "target_word": target_counts[seen_ids],
            "background_word": background_counts[seen_ids],
        }
    )


def _compute_word_counts(
    encoded: DataFrame, unlisted_bigrams: DataFrame, n_listed: int
) -> DataFrame:
    """Return the unigram counts ``word, target_word, background_word`` for the whole vocabulary."""
    listed_counts = encoded.select("in_target", "ids").mapInArrow(
        partial(_count_ids, n_listed=n_listed),
        "word long, target_word long, background_word long",
    )
    unlisted_counts = unlisted_bigrams.filter(
        "background_unlisted_word > 0"
    ).selectExpr("word", "bigint(in_target)", "1L")
    return materialize(
        listed_counts.union(unlisted_counts)
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in _build_count_aggregates("word")))
    )


def _with_bigram_counts(
    tokens: DataFrame, key_cols: list[str], max_common: int
) -> DataFrame:
    """Add bigram counts by ``key_cols``. At most ``max_common`` distinct bigrams may be flagged ``common``."""
    common_df, rare_df = (
        tokens.filter(predicate).drop("common")
        for predicate in ("common", "NOT common")
    )
    common_df = common_df.join(
        broadcasts.broadcast_if_few_rows(
            _count_by_key(common_df, key_cols, "pair"), max_common
        ),
        key_cols,
    )
    rare_df = rare_df.withColumns(
        {
            name: count.over(Window.partitionBy(key_cols))
            for name, count in _build_count_aggregates("pair").items()
        }
    )
    return common_df.unionByName(rare_df)


def _build_bigrams_with_counts(
    encoded: DataFrame,
    unlisted_bigrams: DataFrame,
    n_listed: int,
    hot_word_ids: list[int],
    max_common: int,
) -> DataFrame:
    """Return all tokens with bigram counts. A bigram is common if both words are hot or their rank product is small."""
    both_hot = col("context").isin(hot_word_ids) & col("word").isin(hot_word_ids)
    # At most n * (1 + ln n) pairs of ranks have a product of n or less.
    remaining_budget = max_common - len(hot_word_ids) ** 2
    has_small_rank_product = expr(
        f"(context + 1L) * (word + 1L) <= {int(remaining_budget / (1 + math.log1p(remaining_budget)))}"
    )

    # Pack two listed ids into one long, which keeps nearly all shuffled rows narrow and fast to sort.
    pair_key = expr(f"context * {n_listed}L + word AS pair")
    listed_pairs, resolved_pairs = (
        tokens.filter(_BOTH_FREQUENT_SQL).select(
            "doc_id",
            "in_target",
            pair_key,
            (has_small_rank_product | both_hot).alias("common"),
        )
        for tokens in (
            _explode_bigrams(encoded, "sequence(0, size(ids) - 1)"),
            unlisted_bigrams,
        )
    )
    hashed_pairs = unlisted_bigrams.filter(f"NOT {_BOTH_FREQUENT_SQL}").withColumn(
        "common", both_hot
    )
    return (
        _with_bigram_counts(listed_pairs.union(resolved_pairs), ["pair"], max_common)
        .selectExpr(
            "*", f"pair div {n_listed} AS context", f"pair % {n_listed} AS word"
        )
        .unionByName(
            _with_bigram_counts(hashed_pairs, _BIGRAM_COLUMNS, max_common),
            allowMissingColumns=True,
        )
    )


def _with_word_counts(tokens: DataFrame, listed: DataFrame, n_listed: int) -> DataFrame:
    """Add unigram counts for each token's context and word from ``listed``, falling back to the unlisted counts."""
    for col_name in _BIGRAM_COLUMNS:
        coalesced_counts = {
            name: coalesce(name, fallback)
            for name, fallback in zip(
                _build_count_aggregates(col_name),
                _build_count_aggregates(f"unlisted_{col_name}"),
            )
        }
        counts = broadcasts.broadcast_if_few_rows(
            listed.toDF(col_name, *_build_count_aggregates(col_name)), n_listed
        )
        tokens = tokens.join(counts, col_name, "left").withColumns(coalesced_counts)
    return tokens


def _token_loss(
    model: str, own: Column, scale: float, n_tokens: int, n_ids: int, prior: float
) -> Column:
    """Return a token's leave-one-out loss under ``model``, where ``own`` is its contribution to the counts."""
    unigram_prob = (col(f"{model}_word") * scale + 1) / (n_tokens + n_ids)
    pair_count, context_count = (
        (col(f"{model}_{suffix}") - own) * scale for suffix in ("pair", "context")
    )
    # Avoid Spark's log2, which computes two logarithms per row.
    return rint(
        log((pair_count + prior * unigram_prob) / (context_count + prior))
        * (-_FIXED_POINT_SCALE / math.log(2))
    ).cast("long")


@materialize_and_clean_up
def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    prior: float = 100.0,
    listed_words: int = 200_000,
    common_words: int = 700,
) -> DataFrame:
    """Score each document, returning only ``doc_id, n_tokens, target_bits, background_bits, score``.

    The target is the set of rows where ``in_target`` is true. The bits columns are mean per-token losses over the
    full ``text``, and ``score`` is their difference. The vocabulary is every word that occurs at least twice in the
    target; all others map to a single unknown word. ``listed_words`` and ``common_words`` limit broadcast sizes and
    do not affect the result. The end of a text counts as a token, so a null or empty text has one token. Rows with
    the same ``doc_id``, including null, are all counted and aggregated into one row. If the target is empty, the two
    models are identical and every score is 0. Empty input gives an empty result.
    """
    if prior <= 0:
        raise ValueError("the prior must be positive")
    flagged_docs = docs.select(
        "doc_id", "text", coalesce(in_target, lit(False)).alias("in_target")
    )
    listed = _get_frequent_words(flagged_docs.filter("in_target"), listed_words)
    n_listed = len(listed) + _FIRST_WORD_ID
    encoded = _encode_documents(flagged_docs, listed)
    unlisted_bigrams = _look_up_rare_words(encoded)
    word_counts = _compute_word_counts(encoded, unlisted_bigrams, n_listed)
    totals = word_counts.selectExpr(
        "sum(target_word)", "sum(background_word)", "count_if(word < 0)"
    ).first()
    n_target, n_background, n_unlisted = (n or 0 for n in totals)
    hot_word_ids = [
        row.word
        for row in word_counts.filter(
            col("background_word") * common_words > n_background
        ).collect()
    ]
    bigrams = _build_bigrams_with_counts(
        encoded, unlisted_bigrams, n_listed, hot_word_ids, common_words**2
    )

    loss = partial(
        _token_loss, n_tokens=n_target, n_ids=n_listed + n_unlisted, prior=prior
    )
    losses = {
        "target_bits": loss("target", col("in_target").cast("int"), 1.0),
        "background_bits": loss("background", lit(1), n_target / max(n_background, 1)),
    }
    return (
        _with_word_counts(bigrams, word_counts.filter("word >= 0"), n_listed)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_tokens"),
            *(
                (F.sum(value) / _FIXED_POINT_SCALE / F.count("*")).alias(name)
                for name, value in losses.items()
            ),
        )
        .selectExpr("*", "target_bits - background_bits AS score")
    )
