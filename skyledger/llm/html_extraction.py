"""Extract the main text of web pages using a graphical model over their element trees.

Each page is parsed into blocks (``html_tree``) and featurized (``page_features``). Belief
propagation over the tree gives each block's probability of being content (``tree_model``), so a
short line inside an article is kept while a long reader comment is dropped with its section. The
model is trained on a bounded sample of labelled pages; extraction is a single pass with no shuffle.

Character references are decoded, whitespace within a block is collapsed to one space, and blocks
are joined by a blank line. Null or empty HTML yields empty text. Malformed markup is parsed on a
best-effort basis, regardless of length or depth. Duplicate rows are processed independently, and
empty input yields an empty result.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tree_model
from skyledger.llm.html_tree import Forest
from skyledger.llm.page_features import N_FEATURES, Layout
from skyledger.llm.page_layouts import generate_synthetic_pages
from skyledger.llm.sampling import stable_sample
from skyledger.llm.tasks import SMALL_SLICE, Batches, map_batches, slice_batches

_BLOCK_BREAK = "\n\n"


def sample_pages(
    pages: DataFrame, max_pages: int = 200, max_bytes: int = 200_000
) -> DataFrame:
    """Return a deterministic training sample, bounded by page count and size per page."""
    sample = stable_sample(pages, F.xxhash64("html"), max_pages)
    return sample.filter(F.octet_length("html") <= max_bytes)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html`` and ``text`` for pages whose main text is marked by one article element."""
    labelled = map_batches(
        pages.select("html"), _label_batches, "html string, text string"
    )
    return labelled.filter("text != ''")


def train(
    labelled: DataFrame, max_pages: int = 200, n_starter_pages: int = 500
) -> np.ndarray:
    """Train model weights on ``html`` labelled with its main ``text``, plus synthetic pages.

    At most ``max_pages`` labelled rows are used. Rows containing nulls are ignored.
    """
    rows = sample_pages(labelled.select("html", "text").dropna(), max_pages).collect()
    return fit(chain(rows, generate_synthetic_pages(n_starter_pages)))


def fit(labelled: Iterable[tuple[str, str]]) -> np.ndarray:
    """Fit weights to (HTML, main text) pairs. Blocks found in the main text count as content."""
    labelled = list(labelled)
    if not labelled:
        raise ValueError("There is no labelled page to train on")
    layout = Layout(Forest(html for html, _ in labelled))
    is_content = []
    for page, (_, text) in zip(layout.pages(), labelled, strict=True):
        content_blocks = set(text.split(_BLOCK_BREAK)) - {""}
        is_content += [block in content_blocks for block in layout.texts[page]]
    return tree_model.fit(
        layout.trees(), layout.states(np.array(is_content)), N_FEATURES
    )


def extract_text(
    pages: DataFrame, weights: np.ndarray, keep_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return ``keep_cols``, the main ``text`` extracted from ``html``, and ``n_chars`` per page.

    ``confidence`` is the mean probability of the predicted block labels, or 1 with no blocks.
    """
    schema = (
        f"{pages.select(*keep_cols).schema.toDDL()}, text string, confidence double"
    )
    extracted = map_batches(
        pages.select(*keep_cols, "html"),
        partial(_extract_batches, weights=weights),
        schema,
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(*keep_cols, "text", n_chars, "confidence")


def _join_blocks(layout: Layout, mask: np.ndarray) -> pa.Array:
    blocks = (
        compress(layout.texts[page], mask[page].tolist()) for page in layout.pages()
    )
    return pa.array(map(_BLOCK_BREAK.join, blocks), pa.string())


def _label_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html", SMALL_SLICE):
        layout = Layout(Forest(batch["html"].to_pylist()))
        yield batch.append_column("text", _join_blocks(layout, layout.marked_content()))


def _extract_batches(batches: Batches, weights: np.ndarray) -> Batches:
    for batch in slice_batches(batches, "html", SMALL_SLICE):
        layout = Layout(Forest(batch["html"].to_pylist()))
        content_probs = tree_model.content_marginals(layout.trees(), weights)
        is_text = layout.nodes.chars > 0
        expected_errors = np.add.reduceat(
            np.minimum(content_probs, 1 - content_probs) * is_text, layout.roots
        )
        n_blocks = np.add.reduceat(is_text, layout.roots, dtype=np.int64)
        yield (
            batch.drop_columns(["html"])
            .append_column(
                "text", _join_blocks(layout, is_text & (content_probs >= 0.5))
            )
            .append_column(
                "confidence", pa.array(1 - expected_errors / np.maximum(n_blocks, 1))
            )
        )
