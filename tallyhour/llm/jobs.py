"""Jobs that run the corpus operators on a folder of tables stored as ``<folder>/<name>.parquet``.

The classifiers train on all but one fold of the documents. The remaining fold is flagged ``held_out`` so that
accuracy can be evaluated directly from the job output.
"""

from __future__ import annotations

from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, crc32, lit, lower, lpad

from tallyhour.llm import (
    bpe,
    cross_entropy,
    decontamination,
    embeddings,
    extraction,
    filter_audit,
    language,
    mixing,
    quality,
    search,
    simhash,
    token_files,
    toxicity,
)
from tallyhour.llm.batches import CHUNK_BYTES
from tallyhour.llm.rules import RuleEnsemble
from tallyhour.llm.vocabulary import (
    DEFAULT_RANKS_FILE,
    MULTILINGUAL_RANKS_FILE,
    read_vocabulary,
)
from tallyhour.operators import broadcasts
from tallyhour.sources.scratch import materialize, new_scoped_path

__all__ = [
    "page_main_text",
    "document_languages",
    "document_quality",
    "document_toxicity",
    "target_likeness",
    "near_duplicate_documents",
    "near_duplicate_embeddings",
    "benchmark_overlap",
    "source_mix",
    "filter_interactions",
    "benchmark_search",
    "token_round_trip",
    "packed_token_counts",
]

SOURCE_WEIGHTS = (1, 2, 3)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Holdout(NamedTuple):
    """A holdout split of the documents where the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``."""

    fold: int
    n_folds: int

    def _contains(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.n_folds == self.fold

    def flag(self) -> Column:
        return coalesce(self._contains(), lit(False)).alias("held_out")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the training rows. Rows with a null id belong to no fold and are neither held out nor trained on."""
        return rows.filter(~self._contains())


LANGUAGE_HOLDOUT = QUALITY_HOLDOUT = Holdout(2, 4)
TOXICITY_HOLDOUT = Holdout(0, 5)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, and cap the session's Arrow batch size at two chunks unless a limit is already set.

    Each task holds several copies of a batch outside the JVM heap. The operators never modify the session config.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 2 * CHUNK_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", col(column).alias("label")
    )


def train_quality_rules_from_folder(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality classifier on the folder's documents and labels."""
    train_labels = QUALITY_HOLDOUT.others(_read_labels(spark, folder, "quality"))
    return quality.train_quality_rules(
        read_table(spark, folder, "documents"), train_labels
    )


def train_toxicity_model_from_folder(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the folder's documents and labels."""
    train_labels = TOXICITY_HOLDOUT.others(_read_labels(spark, folder, "toxic"))
    return toxicity.train_toxicity_model(
        read_table(spark, folder, "documents"), train_labels
    )


def mix_with_round_robin_weights(sized_docs: DataFrame) -> DataFrame:
    """Mix documents that have a ``size`` column, assigning ``SOURCE_WEIGHTS`` round-robin to sources in name order."""
    sized_docs = materialize(sized_docs)
    sources = [total.source for total in mixing.collect_source_totals(sized_docs)]
    return mixing.mix_sources(sized_docs, dict(zip(sources, cycle(SOURCE_WEIGHTS))))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text using the built-in extractor."""
    extracted = extraction.extract_main_text(
        read_table(spark, folder, "pages"), extraction.train_default_extractor(spark)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(LANGUAGE_HOLDOUT.others(docs))
    return language.identify_languages(docs, model).select(
        "doc_id", LANGUAGE_HOLDOUT.flag(), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being high quality and predict whether to keep it."""
    scored = quality.score_quality(
        read_table(spark, folder, "documents"),
        train_quality_rules_from_folder(spark, folder),
    )
    return scored.select("doc_id", QUALITY_HOLDOUT.flag(), "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being toxic and predict whether to drop it."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"),
        train_toxicity_model_from_folder(spark, folder),
    )
    return scored.select("doc_id", TOXICITY_HOLDOUT.flag(), "score", "predicted")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus; lower is better."""
    positive_labels = (
        _read_labels(spark, folder, "quality").filter("label = 1").distinct()
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labelled = docs.join(broadcasts.counted(positive_labels), "doc_id", "left")
    return cross_entropy.cross_entropy_difference(labelled, col("label") == 1)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near-duplicates."""
    groups = simhash.find_simhash_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return embeddings.find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matching items."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        read_table(spark, folder, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with source weights 1, 2 and 3."""
    sized_docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    return mix_with_round_robin_weights(sized_docs).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, high-quality and toxic documents that five filters remove per source under every ordering."""
    filter_results = filter_audit.evaluate_filters(
        read_table(spark, folder, "documents"), ["source"]
    )
    label_flags = [bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic")]
    labelled = filter_results.join(
        read_table(spark, folder, "labels").groupBy("doc_id").agg(*label_flags),
        "doc_id",
        "left",
    )
    loss_conditions = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return filter_audit.audit_filter_orders(
        labelled, coalesce("source", lit("")), loss_conditions
    )


def benchmark_search(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Retrieve the top BM25 matches for each benchmark item to detect paraphrased leaks."""
    index = search.build_index(read_table(spark, folder, "documents"))
    return search.search(index, read_table(spark, folder, "benchmark"), top)


def token_round_trip(
    spark: SparkSession, folder: str, ranks_file: str = DEFAULT_RANKS_FILE
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return bpe.encode_and_decode(
        read_table(spark, folder, "documents"), read_vocabulary(ranks_file)
    ).selectExpr(
        "doc_id",
        "length(id_bytes) div 4 AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_token_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    ranks_file: str = MULTILINGUAL_RANKS_FILE,
) -> DataFrame:
    """Pack documents into flat token files for training, then read back each document's offset and token count.

    Files are written to the new folder ``output``, which defaults to a path in the session's scratch space.
    """
    vocabulary = read_vocabulary(ranks_file)
    docs = read_table(spark, folder, "documents")
    doc_locations = token_files.write_token_files(
        docs, vocabulary, output or new_scoped_path(spark, "tokens")
    )
    spans = token_files.find_document_spans(
        doc_locations, vocabulary.size, token_files.token_id_dtype(vocabulary)
    )
    return doc_locations.join(spans, ["path", "ordinal"]).select(
        "doc_id", "n_tokens", "path", "start"
    )
