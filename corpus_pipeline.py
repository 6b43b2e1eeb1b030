"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the output of the previous stage, and the input table directory, from which
it reads labels or the benchmark. Both classifiers are trained on that directory's labelled documents,
so a document's prediction does not depend on the other documents being scored.

Filter stages return rows unchanged, including any extra columns, and empty input gives empty output.
Texts are evaluated in full. Null text is treated as empty, which only the quality stage rejects; nulls in
other columns have no effect, and a null source is mixed like any other. Duplicate rows are treated
identically until the near-duplicate stage keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhour.llm import decontamination, jobs, mixing, quality, simhash, toxicity
from tallyhour.llm.frames import pack_row, unpack_row
from tallyhour.sources.scratch import materialize_and_clean_up


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Documents with no words are dropped."""
    scored = quality.score_quality(
        docs.select(pack_row(), "text"),
        jobs.train_quality_rules_from_folder(spark, sf_dir),
    )
    return unpack_row(scored.filter("predicted = 1"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as more likely non-toxic than toxic."""
    scored = toxicity.score_toxicity(
        docs.select(pack_row(), "text"),
        jobs.train_toxicity_model_from_folder(spark, sf_dir),
    )
    return unpack_row(scored.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per selected segment of ``text``, with its ``shard, block, start, stop``.

    Requires ``doc_id, text, source``. Other columns pass through and still describe the whole document, except
    ``n_chars``, which becomes the segment length, and any that the new columns overwrite.
    """
    packed_df = docs.select(
        pack_row().dropFields("text").alias("row"), "doc_id", "source", "text"
    )
    segments_df = mixing.explode_text_pieces(
        jobs.mix_with_round_robin_weights(
            packed_df.withColumn("size", mixing.word_count())
        )
    )
    with_length_df = segments_df.withColumn("n_chars", length("text").cast("long"))
    return unpack_row(
        with_length_df, "text", "n_chars", "shard", "block", "start", "stop"
    )


STAGES = [
    ("quality", filter_by_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, and deleted once the next one is written.
    """

    @materialize_and_clean_up
    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        return stage(
            spark,
            (
                run_stages(upstream)
                if upstream
                else jobs.read_table(spark, sf_dir, "documents")
            ),
            sf_dir,
        )

    return run_stages(STAGES)
