import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tallyhour.llm import bpe
from tallyhour.llm.batches import blocks
from tallyhour.llm.vocabulary import SPLIT_PATTERN, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    build_reference_encoder,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("'''   \n\t\xa0\x1csrtelvdmSé1٣.!\U0001f600", max_size=14), max_size=5
    )
)
def test_pre_tokenization_matches_split_pattern(vocabulary, texts):
    actual = vocabulary.pre_tokens(pa.array(["sliced off", *texts])[1:])
    assert actual.to_pylist() == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_scripts_and_versions(vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 3)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    words = vocabulary.pre_tokens(pa.array([text])).flatten().to_pylist()
    assert [
        token for word in words for token in vocabulary.encode_word(word)
    ] == build_reference_encoder()(text)


def test_block_boundaries_are_independent_of_batch_size():
    table = pa.table({"text": [None, "a" * 30, "b" * 5, "", "c" * 12, "d", "e" * 9]})
    for batch_size in (1, 3, 7):
        assert list(
            map(len, blocks(table.to_batches(batch_size), block_bytes=10, row_bytes=2))
        ) == [2, 3, 2]


@pytest.mark.parametrize(
    ("block_bytes", "n_buckets"), [(bpe.BLOCK_BYTES, None), (256, 3)]
)
def test_token_ids_match_tiktoken_and_round_trip(
    frame, vocabulary, block_bytes, n_buckets
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  they'll\n\n 'tis 1234 ",
        prose(rng, 400_000),
        " " * 5_000 + "x",
    ]
    texts.append("".join(rng.choices("acgt", k=300_000)))
    docs = [
        *enumerate(texts + [prose(rng, 50) for _ in range(40)]),
        (7, texts[7]),
        (7, "the same id"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, docs), "block", "bucket", "ids"
    ).repartition(3)
    actual = (
        bpe.decode(bpe.encode(docs_df, vocabulary, block_bytes, n_buckets), vocabulary)
        .toArrow()
        .to_pylist()
    )
    encode = build_reference_encoder()
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in docs
    )
    fused_rows = (
        bpe.encode_and_decode(docs_df, vocabulary, block_bytes, n_buckets)
        .toArrow()
        .to_pylist()
    )
    assert Counter(tuple(row.values()) for row in fused_rows) == Counter(
        (row["doc_id"], np.array(row["ids"], "<u4").tobytes(), row["decoded"])
        for row in actual
    )


def test_word_shared_across_blocks_is_encoded_once(vocabulary, monkeypatch):
    monkeypatch.setattr(
        bpe.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    table = pa.table({"doc_id": [1, 2], "text": ["a b b c", "a c d"]})
    encoded_words = []
    word_blocks = [
        bpe._WordBlock(table.slice(n, 1), n, vocabulary, n_buckets=1) for n in range(2)
    ]
    vocabulary_spy = SimpleNamespace(
        value=SimpleNamespace(
            encode_word=lambda word: encoded_words.append(word) or [0]
        )
    )
    list(
        bpe._encode_bucket(
            (batch for block in word_blocks for batch in block.parcels()),
            vocabulary_spy,
        )
    )
    assert sorted(encoded_words) == [" b", " c", " d", "a"]


def test_encoding_cache_respects_size_limit_and_reencodes_evicted_words(vocabulary):
    rng = random.Random(2)
    encode = build_reference_encoder()
    max_bytes = 50_000
    clauses = [
        "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(100))
        for _ in range(200)
    ]
    cache = bpe._WordEncodingCache(vocabulary, max_bytes)
    for clause in clauses * 2:
        word = clause.encode()
        assert cache[word] == b"".join(
            token.to_bytes(4, "little") for token in encode(clause)
        )
        assert (
            sum(
                len(cached_word) + len(ids)
                for cached_word, ids in cache.items()
                if cached_word != word
            )
            <= max_bytes
        )


def test_encode_rejects_nondeterministic_input(spark, vocabulary):
    # nanoTime returns a different value on each scan.
    nondeterministic_df = spark.range(1).selectExpr(
        "id AS doc_id", "reflect('java.lang.System', 'nanoTime') AS text"
    )
    with pytest.raises(Exception, match="changed between two readings"):
        bpe.encode(nondeterministic_df, vocabulary).collect()


def test_replaces_invalid_utf8_and_handles_empty_input(frame, vocabulary):
    # The text intentionally contains invalid UTF-8.
    docs_df = frame("raw binary", [(b"ka \xff lo",)]).select(
        lit(1).alias("doc_id"), expr("string(raw) AS text")
    )
    assert bpe.encode(docs_df, vocabulary).first().ids == build_reference_encoder()(
        "ka � lo"
    )
    assert (
        bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).collect() == []
    )
    assert bpe.encode_and_decode(docs_df.limit(0), vocabulary).collect() == []


def test_decode_returns_null_for_invalid_ids_and_raw_bytes_for_partial_characters(
    frame, vocabulary
):
    lead_id = vocabulary.ranks[b"\xc3"]
    id_lists = [
        [lead_id],
        [],
        None,
        [lead_id, None],
        [lead_id, -1],
        [vocabulary.size],
        [2**31 - 1],
        [lead_id, lead_id],
    ]
    ids_df = with_conflicting_columns(
        frame("ids array<int>", [(ids,) for ids in id_lists]), "decoded"
    )
    result_df = bpe.decode(ids_df, vocabulary)
    assert [row.decoded for row in result_df.collect()] == [
        b"\xc3",
        b"",
        *[None] * 5,
        b"\xc3\xc3",
    ]
    assert_columns_preserved(result_df)
