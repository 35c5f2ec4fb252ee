"""Extract the main text of web pages using a graphical model over the DOM tree.

Each node has one of three states: frame (an ancestor of the article), content or boilerplate.
Parent-child potentials propagate evidence, so a one-word paragraph inside an article is kept,
while a long comment inside a boilerplate section is dropped.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.llm.arrays import (
    binary_runs,
    flatten_binary,
    run_offsets,
    strings,
    sum_runs,
)
from chatwarden.llm.page_features import FEATURES_PER_NODE, N_FEATURES, ParsedPages
from chatwarden.llm.tasks import Columns, derive_columns
from chatwarden.llm.training import labelled_sample
from chatwarden.llm.tree_model import Forest, TreeModel

_STATES = _FRAME, _CONTENT, _BOILERPLATE = range(3)


def train_extractor(labelled: DataFrame, max_pages: int = 1000) -> TreeModel:
    """Fit the model on at most `max_pages` rows of `(page_id, html, main_text)`.

    `main_text` is the expected output, one block per line; pages where it is null are skipped.
    With no labelled pages, the model never predicts content.
    """
    labels = labelled.filter(F.isnotnull("main_text")).select(
        "page_id", F.lit(0).alias("label")
    )
    pages = labelled.select("page_id", "html", "main_text")
    sample = labelled_sample(pages, labels, "page_id", max_pages)
    added_schema = "n_nodes bigint, nodes binary"
    table = derive_columns(
        sample, _extract_training_features, added_schema, ["page_id"], "html"
    ).toArrow()
    table = table.sort_by("page_id")
    nodes = (
        flatten_binary(table["nodes"], "<i4")
        .reshape(-1, 3 + FEATURES_PER_NODE)
        .astype(np.intp)
    )
    (parents, depths, states), sizes = nodes[:, :3].T, table["n_nodes"].to_numpy()
    roots = np.repeat(run_offsets(sizes)[:-1], sizes)
    forest = Forest(np.where(depths > 0, parents + roots, -1), depths)
    return TreeModel.fit(forest, nodes[:, 3:], states, (N_FEATURES, len(_STATES)))


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return `(page_id, url, text, confidence)` for each `(page_id, url, html)` row.

    `text` contains the blocks whose content marginal exceeds `threshold`, one per line in document
    order, with character references decoded and whitespace collapsed. A line break in the markup
    ends a block. `confidence` is the mean marginal of those blocks.

    Null or empty pages, and pages without content, produce empty text and a null confidence. Pages
    are never truncated by length or depth. Rows are processed independently, including duplicates
    and rows with a null id or URL. Other columns are ignored.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> Columns:
        parsed = ParsedPages(strings(chunk["html"]))
        marginals = model.infer(parsed.forest, parsed.features()).marginals[:, _CONTENT]
        is_content = parsed.is_text & (marginals > threshold)
        texts = [
            "\n".join(parsed.texts[i] for i in blocks)
            for blocks in _group_by_page(parsed, is_content)
        ]
        counts = sum_runs(is_content, parsed.sizes)
        means = sum_runs(marginals * is_content, parsed.sizes) / np.maximum(counts, 1)
        return texts, pa.array(means, mask=counts == 0)

    inputs = pages.select("page_id", "url", "html")
    added_schema = "text string, confidence double"
    return derive_columns(
        inputs, extract_chunk, added_schema, ["page_id", "url"], "html"
    )


def _group_by_page(pages: ParsedPages, mask: np.ndarray) -> Iterator[list[int]]:
    indices = np.flatnonzero(mask)
    return (
        part.tolist()
        for part in np.split(indices, np.searchsorted(indices, pages.roots[1:]))
    )


def _extract_training_features(chunk: pa.RecordBatch) -> Columns:
    """Serialise the parent, depth, state and features of every node in each labelled page."""
    pages = ParsedPages(strings(chunk["html"]))
    parents = pages.forest.parents - pages.roots[pages.page]
    states = _label_nodes(pages, strings(chunk["main_text"]))
    nodes = np.column_stack([parents, pages.forest.depths, states, pages.features()])
    return pages.sizes, binary_runs(
        nodes.astype("<i4").ravel(), pages.sizes * nodes.shape[1]
    )


def _label_nodes(pages: ParsedPages, main_texts: list[str]) -> np.ndarray:
    """Label nodes, marking content from the matched blocks up to their lowest common ancestor."""
    is_match = np.zeros(len(pages.texts), bool)
    for blocks, main_text in zip(
        _group_by_page(pages, pages.is_text), main_texts, strict=True
    ):
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        matcher = SequenceMatcher(
            None, [pages.texts[i] for i in blocks], lines, autojunk=False
        )
        for start, _, size in matcher.get_matching_blocks():
            is_match[blocks[start : start + size]] = True
    match_counts = pages.forest.sum_below(is_match)
    is_common_ancestor = (
        match_counts == match_counts[pages.roots][pages.page]
    ) & ~pages.is_text
    is_frame = pages.forest.sum_below(is_common_ancestor) > 1
    return np.select([match_counts == 0, is_frame], [_BOILERPLATE, _FRAME], _CONTENT)
