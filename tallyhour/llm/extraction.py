"""Extracts the main text of web pages with a conditional random field (CRF) over their text blocks.

Whether a block is main content depends on its neighbours as much as on its own features: a two-word paragraph
between two article paragraphs is part of the article. A page's blocks are therefore modelled as a linear chain,
with separate transition types within and between containers, and Viterbi decoding labels them jointly.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tallyhour.llm.batches import sanitize_utf8, apply_text_udf
from tallyhour.llm.crf import LinearChainCRF, ChainBatch, fit_crf, viterbi_decode
from tallyhour.llm.examples import bounded_sample
from tallyhour.llm.frames import with_derived_columns
from tallyhour.llm.html_blocks import Page
from tallyhour.llm.page_features import extract_block_features
from tallyhour.llm.page_maker import generate_labelled_pages
from tallyhour.sources.scratch import materialize, scratch_scope

DEFAULT_TRAINING_PAGES = 3_000

_INT_LIST_TYPE = pa.list_(pa.int32())
_LABELLED_SCHEMA = pa.schema(
    {
        "ticket": pa.int64(),
        "features": pa.list_(pa.list_(pa.string())),
        "kinds": _INT_LIST_TYPE,
        "labels": _INT_LIST_TYPE,
    }
)


def _get_transition_types(page: Page) -> list[int]:
    """Return 1 for each block in the same container as the previous block, and 0 otherwise."""
    containers = [None, *(block.container for block in page.blocks)]
    return [int(previous is current) for previous, current in pairwise(containers)]


def _align_block_labels(page: Page, main_text: str) -> list[int]:
    """Label the blocks that match the lines of ``main_text``, aligning in order to exclude duplicates in teasers."""
    target_lines = [" ".join(line.split()) for line in main_text.split("\n")]
    target_line_set = set(target_lines)
    labels = [0] * len(page.blocks)
    # A line appears in the article either with all of its blocks or with only the first (without its insets).
    block_ranges = [
        line.blocks if line.text(line.blocks) in target_line_set else line.blocks[:1]
        for line in page.lines
    ]
    line_texts = [line.text(blocks) for line, blocks in zip(page.lines, block_ranges)]
    for start, _, length in SequenceMatcher(
        None, line_texts, target_lines, autojunk=False
    ).get_matching_blocks():
        for blocks in block_ranges[start : start + length]:
            labels[blocks.start : blocks.stop] = [1] * len(blocks)
    return labels


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_hash, html, main_text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            page = Page(html)
            row = (
                row_hash,
                list(extract_block_features(page)),
                _get_transition_types(page),
                _align_block_labels(page, main_text),
            )
            yield pa.record_batch([[value] for value in row], schema=_LABELLED_SCHEMA)


@scratch_scope()
def train_extractor(
    labelled: DataFrame, max_pages: int = 5_000, max_bytes: int = 128 * 2**20
) -> LinearChainCRF:
    """Train an extractor on pages with ``html`` and ``main_text`` columns, where ``main_text`` has one block per line.

    Training uses a sample of at most ``max_pages`` untruncated pages totalling at most ``max_bytes`` of HTML. Rows
    with a null in either column are skipped. A model trained on no pages extracts nothing.
    """
    valid_df = labelled.select(
        sanitize_utf8("html"), sanitize_utf8("main_text")
    ).dropna()
    sample = materialize(
        bounded_sample(valid_df, "html", max_pages).selectExpr(
            "xxhash64(*) AS ticket", "*"
        )
    )
    html_sizes = sorted(
        sample.groupBy("ticket").agg(F.sum(octet_length("html"))).collect()
    )
    n_within_budget = sum(
        total <= max_bytes for total in accumulate(size for _, size in html_sizes)
    )
    training_table = (
        sample.filter(
            col("ticket") < html_sizes[n_within_budget].ticket
            if n_within_budget < len(html_sizes)
            else lit(True)
        )
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            _label_blocks,
            "ticket long, features array<array<string>>, kinds array<int>, labels array<int>",
        )
        .toArrow()
        .sort_by("ticket")
    )
    features, transition_types, labels = (
        training_table[name].combine_chunks()
        for name in ("features", "kinds", "labels")
    )
    chains = ChainBatch(
        labels.value_lengths().to_numpy(), transition_types.flatten().to_numpy()
    )
    return fit_crf(features.flatten(), labels.flatten().to_numpy(), chains)


@scratch_scope()
def train_default_extractor(spark: SparkSession) -> LinearChainCRF:
    """Train a deterministic default extractor on synthetic pages, for use when no labelled pages are available."""
    return train_extractor(
        materialize(generate_labelled_pages(spark, range(DEFAULT_TRAINING_PAGES)))
    )


def _extract_texts(htmls: pa.Array, model: LinearChainCRF) -> pa.Array:
    lines_by_page = []
    lengths = []
    scores = []
    transition_types = []
    for html in htmls:
        page = Page(html.as_py())
        lines_by_page.append(page.lines)
        lengths.append(len(page.blocks))
        scores += map(model.score, extract_block_features(page))
        transition_types += _get_transition_types(page)
    labels = viterbi_decode(
        np.array(scores),
        model.transitions,
        ChainBatch(np.array(lengths, int), np.array(transition_types, int)),
    )
    main_blocks_by_page = (
        set(np.flatnonzero(page_labels).tolist())
        for page_labels in np.split(labels, np.cumsum(lengths))
    )
    texts = [
        "\n".join(filter(None, (line.text(main_blocks) for line in lines)))
        for lines, main_blocks in zip(lines_by_page, main_blocks_by_page)
    ]
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add the article ``text`` extracted from each full ``html``, and its length ``n_chars`` in code points.

    Blocks are emitted in page order, one per line, with character references decoded and whitespace collapsed to
    single spaces. A line break in the page ends a block. Null or empty HTML gives an empty text, and empty input
    gives an empty result. No shuffle is required.
    """
    main_text = apply_text_udf(partial(_extract_texts, model=model), "string", "html")
    return with_derived_columns(
        pages,
        main_text,
        lambda text: {"text": text, "n_chars": F.length(text).cast("long")},
    )
