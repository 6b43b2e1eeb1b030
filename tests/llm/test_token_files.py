import random
from collections import Counter
from itertools import accumulate
from pathlib import PurePosixPath
from urllib.parse import unquote

import numpy as np
import pytest

from tallyhour.llm import jobs, token_files
from tallyhour.llm.vocabulary import MULTILINGUAL_RANKS_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    build_reference_encoder,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("dtype", "separator", "block_tokens"),
    [("<u2", 257, 1), (">u4", 70_000, 7), ("<u2", 0, 999)],
)
def test_lengths_round_trip_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, separator, block_tokens
):
    monkeypatch.setattr(token_files, "_BLOCKS_PER_SLICE", 3)
    rng = random.Random(block_tokens)
    # File name -> (document lengths, number of tokens after the last separator).
    file_specs = {
        "many.bin": ([0, 0, 6, 7, 300, *(rng.randrange(12) for _ in range(40)), 0], 0),
        "cut short.bin": ([3], 20),
        "unending.bin": ([], 50),
        "one.bin": ([0], 0),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, n_trailing) in file_specs.items():
        # Adjacent tokens 256 and 1 contain the bytes of 257, a false match for a search that ignores token alignment.
        token_ids = [
            token for n in lengths for token in [*rng.choices([256, 1], k=n), separator]
        ] + [5] * n_trailing
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x01" * bool(n_trailing)
        )
        starts = [0, *accumulate(n + 1 for n in lengths)]
        expected += [
            (name, i, starts[i], length, True) for i, length in enumerate(lengths)
        ]
        expected += [(name, len(lengths), starts[-1], n_trailing, False)] * bool(
            n_trailing
        )

    files_df = token_files.list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        spark.sql("VALUES (NULL, 8L), ('lost.bin', NULL)")
    )
    spans_df = token_files.find_document_spans(
        with_conflicting_columns(files_df, "start"), separator, dtype, block_tokens
    )
    assert sorted(
        (PurePosixPath(unquote(row.path)).name, *row[1:]) for row in spans_df.collect()
    ) == sorted(expected)


def test_packed_tokens_at_index_offsets_match_tiktoken(spark, frame, tmp_path):
    # The last text intentionally contains invalid UTF-8.
    raw_texts = [
        text and text.encode()
        for text in [*EDGE_CASE_TEXTS, prose(random.Random(1), 400_000)]
    ] + [b"ka \xff lo"]
    docs = [*enumerate(raw_texts), (4, raw_texts[4]), (None, b"no id")]
    docs_df = frame("doc_id long, raw binary", docs).selectExpr(
        "doc_id", "string(raw) AS text"
    )
    with_conflicting_columns(docs_df, "path", "ordinal").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    index_df = jobs.packed_token_counts(spark, str(tmp_path), str(tmp_path / "tokens"))
    encode = build_reference_encoder(MULTILINGUAL_RANKS_FILE)

    def read_token_ids(row):
        return tuple(
            np.fromfile(
                row.path.removeprefix("file:"),
                "<u2",
                row.n_tokens,
                offset=2 * row.start,
            ).tolist()
        )

    expected = [
        (doc_id, tuple(encode((raw or b"").decode(errors="replace"))))
        for doc_id, raw in docs
    ]
    assert Counter(
        (row.doc_id, read_token_ids(row)) for row in index_df.collect()
    ) == Counter(expected)
    with pytest.raises(FileExistsError):
        jobs.packed_token_counts(spark, str(tmp_path), str(tmp_path / "tokens"))


def test_empty_file_list_returns_no_spans(frame):
    assert (
        token_files.find_document_spans(
            frame("path string, length long", []), 0
        ).collect()
        == []
    )


def test_out_of_range_separator_or_truncated_file_raises(frame, tmp_path):
    (tmp_path / "short.bin").write_bytes(bytes(4))
    files_df = frame("path string, length long", [(str(tmp_path / "short.bin"), 8)])
    with pytest.raises(ValueError, match="must fit"):
        token_files.find_document_spans(files_df, 70_000)
    with pytest.raises(Exception, match="shorter than it was listed"):
        token_files.find_document_spans(files_df, 0)
