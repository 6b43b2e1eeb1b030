"""Test the corpus jobs on sample tables, empty tables, and tables with corrupted held-out labels."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tallyhour.llm import __main__ as command_line
from tallyhour.llm import definitions, jobs
from tests.llm.support import (
    read_column_by_id,
    assign_fold,
    build_reference_encoder,
    write_corpus,
)
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    to_row_tuples,
    run_sql,
)
from tests.support.tables import read_rows

CLASSIFIERS = ["document_languages", "document_quality", "document_toxicity"]


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def runs(spark, pool, corpus, tmp_path_factory):
    docs = read_rows(corpus, "documents")
    labels = read_rows(corpus, "labels")
    for doc in docs:
        doc.update(
            {"source": None, "n_chars": None}
            | ({"lang": "xx"} if assign_fold(doc["doc_id"], 4) == 2 else {})
        )
    for label in labels:
        label["quality"] ^= assign_fold(label["doc_id"], 4) == 2
        label["toxic"] ^= assign_fold(label["doc_id"], 5) == 0
    dataset_dirs = {
        "sample": corpus,
        "falsified": write_corpus(
            tmp_path_factory.mktemp("falsified"),
            corpus,
            documents=docs[::-1],
            labels=labels,
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), corpus),
    }

    def run_job(job, dataset):
        return getattr(jobs, job)(spark, dataset_dirs[dataset]).toArrow()

    cases = [
        (job, name)
        for name in dataset_dirs
        for job in (CLASSIFIERS if name == "falsified" else jobs.__all__)
    ]
    return {case: pool.submit(run_job, *case) for case in cases}


@pytest.mark.parametrize(
    ("job", "table", "truth", "prediction", "fold", "min_accuracy"),
    [
        ("document_languages", "documents", "lang", "lang_pred", (2, 4), 0.98),
        ("document_quality", "labels", "quality", "predicted", (2, 4), 0.95),
        ("document_toxicity", "labels", "toxic", "predicted", (0, 5), 0.93),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    runs, corpus, job, table, truth, prediction, fold, min_accuracy
):
    rows = runs[job, "sample"].result().to_pylist()
    labels = read_column_by_id(corpus, table, truth)
    assert sorted(row["doc_id"] for row in rows) == sorted(
        read_column_by_id(corpus, "documents", "lang")
    )
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], fold[1]) == fold[0])
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    pairs = [
        (row[prediction], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    accuracy = sum(predicted == actual for predicted, actual in pairs) / len(pairs)
    assert (
        accuracy
        >= min_accuracy
        > max(Counter(actual for _, actual in pairs).values()) / len(pairs)
    )


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_unrelated_columns_and_row_order(
    runs, job
):
    assert_same_table(runs[job, "falsified"].result(), runs[job, "sample"].result())


@pytest.mark.parametrize("job", jobs.__all__)
def test_empty_input_returns_empty_result(runs, job):
    empty = runs[job, "empty"].result()
    assert (
        empty.num_rows == 0
        and empty.schema.types == runs[job, "sample"].result().schema.types
    )


def test_benchmark_overlap_matches_reference_sql(runs, corpus):
    actual = runs["benchmark_overlap", "sample"].result()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(actual, run_sql(corpus, definitions.BENCHMARK_OVERLAP))


@pytest.mark.parametrize("job", ["filter_interactions", "benchmark_search"])
def test_reports_match_reference_sql(runs, corpus, job):
    assert_same_table(
        runs[job, "sample"].result(), run_sql(corpus, getattr(definitions, job.upper()))
    )


def test_token_round_trip_preserves_text_and_matches_tiktoken(runs, corpus):
    encode, expected = build_reference_encoder(), []
    for doc_id, text in read_column_by_id(corpus, "documents", "text").items():
        token_ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(
        to_row_tuples(runs["token_round_trip", "sample"].result()), expected
    )


def test_near_duplicate_embeddings_match_reference_sql(spark, corpus, tmp_path):
    rows = read_rows(corpus, "embeddings")
    # The sample has no near-duplicates, so create some by zeroing vector components.
    rows += [
        row
        | {
            "vec_id": 1_000 * n + row["vec_id"],
            "embedding": [0.0] * n + row["embedding"][n:],
        }
        for row in rows[:30]
        for n in (10, 20)
    ]
    corpus_dir = write_corpus(tmp_path, corpus, embeddings=rows)
    expected = run_sql(corpus_dir, definitions.NEAR_DUPLICATE_EMBEDDINGS)
    assert set(expected["n_links"].to_pylist()) == {0, 1, 2}
    assert_same_table(jobs.near_duplicate_embeddings(spark, corpus_dir), expected)


def test_source_mix_matches_cyclic_weights(runs, corpus):
    rows = runs["source_mix", "sample"].result().to_pylist()
    texts = read_column_by_id(corpus, "documents", "text")
    assert {row["doc_id"]: row["size"] for row in rows} == {
        i: len(text.encode().split()) for i, text in texts.items()
    }
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted({row["source"] for row in rows}))
    }
    size_per_weight = sum(row["size"] for row in rows) / sum(weights.values())
    for source, weight in weights.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(weight * size_per_weight)
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.005
        )


def test_exact_duplicates_share_hex_fingerprint_and_component(runs, corpus):
    texts = read_column_by_id(corpus, "documents", "text")
    component_by_text = {}
    for row in runs["near_duplicate_documents", "sample"].result().to_pylist():
        assert (
            row["fingerprint"] == f"{int(row['fingerprint'], 16):016x}"
            and row["component_id"] <= row["doc_id"]
        )
        assert (
            component_by_text.setdefault(texts[row["doc_id"]], row["component_id"])
            == row["component_id"]
        )
    assert len(component_by_text) < len(texts)


def test_low_quality_documents_are_less_similar_to_target_than_unlabelled(runs, corpus):
    labels = read_column_by_id(corpus, "labels", "quality")
    scores = {0: [], 1: [], None: []}
    for row in runs["target_likeness", "sample"].result().to_pylist():
        scores[labels.get(row["doc_id"])].append(row["score"])
    low_quality_mean, unlabelled_mean = (
        sum(scores[label]) / len(scores[label]) for label in (0, None)
    )
    assert low_quality_mean > unlabelled_mean


def test_cli_runs_job_and_saves_output(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["source_mix", "--input", sample, "--save", str(tmp_path / "mix")]
    )
    assert spark.read.parquet(str(tmp_path / "mix")).count() == len(
        read_rows(sample, "documents")
    )
    command_line.main(
        [
            "benchmark_search",
            "--input",
            sample,
            "--save",
            str(tmp_path / "best"),
            "--top",
            "2",
        ]
    )
    assert {
        row.rank for row in spark.read.parquet(str(tmp_path / "best")).collect()
    } == {1, 2}
