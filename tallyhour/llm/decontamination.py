"""Finds benchmark passages in documents with a prefix-filtered set join, using only DataFrame operations.

Each window of a benchmark item is a set of shingles with their offsets. A document span that matches ``k`` of
a window's ``n`` shingles at the same offsets must match at least one of any ``n - k + 1`` of them (Chaudhuri,
Ganti and Kaushik, 2006). So only that many of the window's rarest shingles, its prefix, are joined with the
documents: just one when the whole window must match. Candidates whose window would extend past either end of
the document are dropped, and the rest are verified word by word.

The search scans the documents twice regardless of benchmark size: once to count shingle frequencies and once to
match prefixes. Each scan broadcasts only a Bloom filter of hashes and shuffles only the rows that pass it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    when,
    xxhash64,
)

from tallyhour.functions.text import ascii_lower
from tallyhour.llm.frames import document_key, evaluate_once, pack_row, unpack_row
from tallyhour.llm.sieve import BloomFilter
from tallyhour.operators import broadcasts
from tallyhour.operators.skew import HOT_KEY_SHARE_DIVISOR
from tallyhour.sources.scratch import materialize_and_clean_up, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_FEW_CANDIDATES = 100_000

# Runs of non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize() -> Column:
    return array_remove(split(ascii_lower(coalesce("text", lit(""))), _SEPARATORS), "")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Return ``window, items, width, n_shingles, needed`` per distinct window, where ``needed`` shingles must match."""
    return (
        benchmark.select("item_id", evaluate_once(_tokenize()).alias("words"))
        .filter("size(words) > 0")
        .withColumn(
            "first",
            expr(
                f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1)))"
            ),
        )
        .groupBy(F.slice("words", col("first"), window_words).alias("window"))
        .agg(collect_set("item_id").alias("items"))
        .withColumn("width", least(size("window"), lit(SHINGLE_WORDS)))
        .withColumn("n_shingles", expr("size(window) - width + 1"))
        .withColumn(
            "needed", ceil(F.round(col("n_shingles") * min_containment, 9)).cast("int")
        )
    )


def _explode_shingles(rows: DataFrame, words: str, position_col: str) -> DataFrame:
    """Explode ``words`` into n-grams of length ``width``, adding the hash ``shingle`` and a 0-based ``position_col``."""
    last_start = size(words) - col("width")
    shingle_words = [
        when(col("width") > i, get(words, col(position_col) + i))
        for i in range(SHINGLE_WORDS)
    ]
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    return rows.withColumn(position_col, starts).withColumn(
        "shingle", xxhash64(*shingle_words)
    )


def _build_document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    tokenized = docs.select(document_key().alias("key"), "text").select(
        "key", evaluate_once(_tokenize()).alias("words")
    )
    with_widths = tokenized.withColumn(
        "width", explode(lit(list(widths)).cast("array<int>"))
    )
    return _explode_shingles(with_widths, "words", "position").drop("width")


def _build_window_prefixes(
    windows: DataFrame, doc_shingles: DataFrame, sieve_bytes: int
) -> DataFrame:
    """Return one row per prefix ``shingle`` and ``offset`` of each window, with its ``count`` in the documents.

    Shingles that occur in no document rank as the rarest, but produce no candidates and are dropped.
    """
    window_shingles = _explode_shingles(windows, "window", "offset")
    filtered_shingles, _ = BloomFilter(window_shingles, "shingle", sieve_bytes).split(
        doc_shingles
    )
    rarest_first = array_sort(
        collect_list(expr("struct(coalesce(count, 0) AS count, offset, shingle)"))
    )
    return materialize(
        window_shingles.join(
            materialize(filtered_shingles.groupBy("shingle").count()), "shingle", "left"
        )
        .groupBy(windows.columns)
        .agg(rarest_first.alias("ranked"))
        .select(
            *windows.columns, expr("inline(slice(ranked, 1, n_shingles - needed + 1))")
        )
        .filter("count > 0")
    )


def _salted_join_on_shingle(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on ``shingle``, salting hot keys with a large share of the candidates, e.g. from a widely quoted item."""
    counts = prefixes.select("shingle", "count").distinct()
    n_salts = ceil(
        col("count")
        * HOT_KEY_SHARE_DIVISOR
        / max(counts.agg(F.sum("count")).first()[0] or 0, _FEW_CANDIDATES)
    )
    # Safe to broadcast: there are fewer than HOT_KEY_SHARE_DIVISOR hot keys.
    hot_keys = broadcast(
        counts.select("shingle", n_salts.alias("n_salts")).filter("n_salts > 1")
    )

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        return (
            rows.join(hot_keys, "shingle", "left")
            .fillna(1, ["n_salts"])
            .withColumn("salt", expr(salt_sql))
            .drop("n_salts")
        )

    replicated_prefixes = add_salt(prefixes, "explode(sequence(0, n_salts - 1))")
    return add_salt(candidates, "pmod(xxhash64(key, position), n_salts)").join(
        replicated_prefixes, ["shingle", "salt"]
    )


def _find_window_matches(
    doc_shingles: DataFrame, windows: DataFrame, window_words: int, sieve_bytes: int
) -> DataFrame:
    """Return ``key, start, stop, items`` for each occurrence of a benchmark window in a document."""
    prefixes = _build_window_prefixes(windows, doc_shingles, sieve_bytes)
    filtered_shingles, _ = BloomFilter(prefixes, "shingle", sieve_bytes).split(
        doc_shingles
    )
    # Keep only the words that a window around the candidate could cover, to avoid shuffling the whole document.
    context_words = expr(
        f"slice(words, position - n_before + 1, n_before + {window_words})"
    )
    candidates = filtered_shingles.withColumn(
        "n_before", least("position", lit(max(window_words - SHINGLE_WORDS, 0)))
    )
    match_count_sql = "size(filter(sequence(1, n_shingles), n -> slice(stretch, n, width) = slice(window, n, width)))"
    return (
        _salted_join_on_shingle(
            candidates.select(
                "key",
                "shingle",
                "position",
                "n_before",
                evaluate_once(context_words).alias("around"),
            ),
            prefixes,
        )
        .filter(
            "offset <= n_before AND n_before - offset + size(window) <= size(around)"
        )
        .withColumn(
            "stretch",
            evaluate_once(expr("slice(around, n_before - offset + 1, size(window))")),
        )
        .filter(
            f"stretch = window OR needed < n_shingles AND {match_count_sql} >= needed"
        )
        .selectExpr(
            "key",
            "position - offset AS start",
            "position - offset + size(window) AS stop",
            "items",
        )
    )


@materialize_and_clean_up
def _find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_containment: float,
    sieve_bytes: int,
) -> DataFrame:
    """Return ``key, n_hit, spans, items`` for each document that matches at least one benchmark window."""
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "a window has at least one word, and containment lies above 0 and at most at 1"
        )
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, min_containment)
    )
    doc_shingles = _build_document_shingles(
        docs, sorted(windows.agg(collect_set("width")).first()[0])
    )
    matches = _find_window_matches(doc_shingles, windows, window_words, sieve_bytes)
    # Both sets stay bounded even for heavily duplicated documents: one by document length, the other by benchmark size.
    matches_by_doc = matches.groupBy("key").agg(
        expr(
            "array_sort(array_distinct(flatten(collect_set(sequence(start, stop - 1))))) AS hit"
        ),
        expr("array_sort(array_distinct(flatten(collect_set(items)))) AS items"),
    )
    starts_sql = "filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1)"
    ends_sql = "filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1)"
    spans_sql = f"zip_with({starts_sql}, {ends_sql}, (first, last) -> named_struct('start', first, 'stop', last + 1))"
    return matches_by_doc.selectExpr(
        "key", "bigint(size(hit)) AS n_hit", f"{spans_sql} AS spans", "items"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    sieve_bytes: int = broadcasts.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words, n_hit, spans, items``, the overlap of each full ``text`` with ``benchmark`` (``item_id, text``).

    Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. It matches where at least a ``min_containment``
    fraction of its shingles occur at the same offsets; values below 1 tolerate word substitutions. ``spans`` are the
    runs of words covered by matches, as 0-based ranges ``[start, stop)``, and ``n_hit`` is their total length.
    ``items`` holds the sorted ids of the matched items. The documents are read three times. ``sieve_bytes`` limits
    the size of the broadcast Bloom filters and does not affect the result.

    A null or empty text has no words, in either table. Item ids are deduplicated, and an item with a null id adds
    to ``spans`` but not to ``items``. An empty benchmark matches nothing, and empty input gives an empty result.
    """
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, min_containment, sieve_bytes
    )
    # Counting words does not require lowercasing.
    n_words = coalesce(
        regexp_count("text", lit(r"[0-9A-Za-z\P{ASCII}]+")), lit(0)
    ).cast("long")
    keyed_docs = docs.select(
        pack_row(), document_key().alias("key"), n_words.alias("n_words")
    )
    defaults = {"n_hit": lit(0), "spans": array(), "items": array()}
    joined = keyed_docs.join(broadcasts.broadcast_if_small(contaminated), "key", "left")
    filled = joined.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
    return unpack_row(filled, "n_words", *defaults)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    sieve_bytes: int = broadcasts.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, and return the rest unchanged."""
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, min_containment, sieve_bytes
    )
    contaminated_keys = broadcasts.broadcast_if_few_rows(
        contaminated.select("key"), contaminated.count()
    )
    return unpack_row(
        docs.select(pack_row(), document_key().alias("key")).join(
            contaminated_keys, "key", "left_anti"
        )
    )
