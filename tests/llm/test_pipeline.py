"""Test each pipeline stage on the sample corpus with injected test documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyhour.sources.scratch import materialize
from tests.llm.support import read_column_by_id, with_conflicting_columns, write_corpus
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.01")


def test_each_stage_drops_injected_documents_with_few_false_positives(
    spark, corpus, tmp_path
):
    docs, labels, items = (
        read_rows(corpus, name) for name in ("documents", "labels", "benchmark")
    )
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    texts = sorted(
        {
            doc["text"]
            for doc in docs
            if doc["doc_id"] in clean_ids and doc["lang"] == "en"
        },
        key=len,
    )
    # Reverse the word order to derive new clean texts. The low-quality and toxic variants are synthetic.
    clean, toxic, contaminated = (
        " ".join(text.split(" ")[::-1]) for text in texts[len(texts) // 2 :][:3]
    )
    # Build a very long text from sentences of clean documents.
    sentences = [sentence for text in texts for sentence in text.split(". ")]
    long_text = ". ".join(
        random.Random(1).sample(sentences, min(len(sentences), 1_500))
    )
    injected_texts = {
        "quality": [None, "", clean.replace(" ", "### ")],
        "toxicity": [toxic.replace(". ", ", stupid idiot. ")],
        "near_duplicates": [clean, clean.replace(" ", "  ", 3)],
        "decontamination": [
            f"{contaminated} {items[0]['text']}",
            f"{long_text} {items[1]['text']}",
        ],
    }
    original = docs[0] | {"doc_id": 10_000, "text": clean, "source": None}
    docs += [original, original]
    expected_dropped_ids = {stage: set() for stage in injected_texts}
    for stage, cases in injected_texts.items():
        for text in cases:
            docs.append(docs[0] | {"doc_id": 10_000 + len(docs), "text": text})
            expected_dropped_ids[stage].add(docs[-1]["doc_id"])
    corpus_dir = write_corpus(
        tmp_path, corpus, documents=docs, labels=labels, benchmark=items
    )

    df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        "score",
        "predicted",
        "size",
    )
    input_dtypes, before = df.dtypes, Counter(df.collect())
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(injected_texts)
    for name, stage in filter_stages:
        df = materialize(stage(spark, df, corpus_dir))
        after = Counter(df.collect())
        dropped_ids = {row.doc_id for row in before if row not in after}
        assert df.dtypes == input_dtypes and after <= before
        assert {
            doc_id for doc_id in dropped_ids if doc_id >= 10_000
        } == expected_dropped_ids[name]
        assert len(dropped_ids & clean_ids) <= len(clean_ids) * (
            0.02 if name in ("quality", "toxicity") else 0.15
        )
        before = after
    assert set(before.values()) == {1}

    words_by_id = {row.doc_id: row.text.encode().split() for row in before}
    n_sampled_words = 0
    for piece in mix_stage(spark, df, corpus_dir).collect():
        assert (
            piece.text.encode().split()
            == words_by_id[piece.doc_id][piece.start : piece.stop]
        )
        n_sampled_words += piece.stop - piece.start
    assert n_sampled_words == pytest.approx(
        sum(map(len, words_by_id.values())), rel=0.001
    )


def test_pipeline_runs_end_to_end_on_sample_and_empty_corpus(
    spark, pool, sample, tmp_path
):
    mix_df, empty_df = pool.map(
        lambda path: corpus_pipeline.run(spark, path),
        [sample, write_corpus(tmp_path, sample)],
    )
    texts = read_column_by_id(sample, "documents", "text")
    assert mix_df.count() > 50 and all(
        row.text in texts[row.doc_id] for row in mix_df.collect()
    )
    assert empty_df.isEmpty() and empty_df.dtypes == mix_df.dtypes
