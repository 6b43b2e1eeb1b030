"""Bounded, deterministic sampling of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from tallyhour.operators import broadcasts
from tallyhour.sources.scratch import materialize

MAX_EXAMPLES = 20_000


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_col``, keeping all rows if the input is within the limit."""
    key_hash = xxhash64(key_col)
    # Prefilter so that the final limit, which runs in a single task, stays small regardless of the partition count.
    prefiltered = df.filter(pmod(key_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return prefiltered.orderBy(key_hash, *df.columns).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Documents are deduplicated by ``doc_id``, and those with a null text or conflicting labels are dropped.
    Texts are not truncated.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .select("doc_id", "label")
        .distinct()
    )
    sampled_labels = broadcasts.counted(
        bounded_sample(valid_labels, "doc_id", max_examples)
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), avg("label").alias("label"))
        .filter("text IS NOT NULL AND label IN (0, 1)")
    )
