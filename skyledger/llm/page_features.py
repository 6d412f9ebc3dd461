"""Extract per-node features for the content model from a batch of parsed pages."""

from itertools import compress

import numpy as np

from skyledger.llm import tree_model
from skyledger.llm.arrays import lengths_to_offsets, parent_indices
from skyledger.llm.html_tree import Forest, Hint, ElementKind, Node

# Exclusive upper bound on each feature's values.
_VALUES_PER_FEATURE = 32
N_FEATURES = 12 * _VALUES_PER_FEATURE


class Layout:
    """A forest stored as arrays in document order, so subtrees are contiguous and cheap to sum.

    A generic container that has no hint and is an only child is dropped, so that redundant nesting
    does not affect the features.
    """

    def __init__(self, forest: Forest) -> None:
        nodes, ends = Node(*np.array(forest.nodes, np.int64).T), np.array(forest.ends)
        is_only_child = (nodes.parent == np.arange(len(ends)) - 1) & (
            ends[nodes.parent] == ends
        )
        keep_mask = ~(
            is_only_child & (nodes.kind == ElementKind.BOX) & (nodes.hint == Hint.NONE)
        )
        n_kept_before = lengths_to_offsets(keep_mask)
        nodes = nodes._replace(parent=n_kept_before[nodes.parent + 1] - 1)
        self.nodes = Node(*(column[keep_mask] for column in nodes))
        self.texts = list(compress(forest.texts, keep_mask.tolist()))
        self.roots = np.flatnonzero(self.nodes.parent < 0)
        self._ends = n_kept_before[ends[keep_mask]]
        self._numbers = np.arange(len(self._ends))
        self._page = parent_indices(np.append(self.roots, len(self._ends)))
        self._parents = np.where(
            self.nodes.parent < 0, self._numbers, self.nodes.parent
        )

    def pages(self) -> list[slice]:
        """Return the slice of node indices for each page."""
        return list(map(slice, self.roots.tolist(), self._ends[self.roots].tolist()))

    def trees(self) -> tree_model.Trees:
        """Build the model input, with markup, text and position features for each node."""
        kind = self.nodes.kind
        hint = self.nodes.hint
        parents = self._parents
        is_text = kind == ElementKind.TEXT
        n_chars = self._total(self.nodes.chars)
        link_density = self._total(self.nodes.link_chars) / np.maximum(n_chars, 1)
        in_boilerplate = self._inside(self._looks_like_furniture())
        text_scores = np.maximum(
            self.nodes.chars - self.nodes.link_chars, 0
        ) * np.where(in_boilerplate, 1, 50)
        score_ratio = self._total(text_scores) / np.maximum(
            self._of_page(self._total(text_scores)), 1
        )
        has_title = self._total(kind == ElementKind.TITLE) > 0
        is_content_markup = (kind == ElementKind.ARTICLE) | (
            (hint == Hint.CONTENT) & (kind != ElementKind.PARAGRAPH)
        )
        relation = self._relation(self._densest(text_scores))
        columns = [
            kind,
            kind[parents] + 16 * is_text,
            hint + 4 * has_title + 8 * (self._total(kind == ElementKind.ARTICLE) > 0),
            np.digitize(n_chars, [8, 20, 50, 100, 200, 500, 1500]) + 8 * is_text,
            np.digitize(link_density, [0.01, 0.25, 0.5, 0.8]) + 8 * is_text,
            np.digitize(score_ratio, [0.02, 0.1, 0.3, 0.6, 0.9]) + 8 * is_text,
            relation + 8 * is_text,
            relation + 8 * has_title + 16 * (kind == ElementKind.BOX),
            self._relation((kind == ElementKind.ARTICLE) & ~in_boilerplate)
            + 8 * (kind == ElementKind.HEADER),
            self._relation(is_content_markup & ~in_boilerplate) + 8 * is_text,
            self.nodes.ends_sentence + 2 * is_text + 4 * in_boilerplate,
            self._looks_like_furniture() + 2 * in_boilerplate[parents],
        ]
        features = (
            np.column_stack(columns) + np.arange(len(columns)) * _VALUES_PER_FEATURE
        )
        n_closed = np.cumsum(np.bincount(self._ends))[:-1]
        return tree_model.Trees(self.nodes.parent, self._numbers - n_closed, features)

    def marked_content(self) -> np.ndarray:
        """Return a mask of text nodes marked up as the article, on pages that have exactly one."""
        in_boilerplate = self._inside(self._looks_like_furniture())
        is_article = (self.nodes.kind == ElementKind.ARTICLE) & ~in_boilerplate
        is_innermost = is_article & (self._total(is_article) == 1)
        has_one_article = self._of_page(self._total(is_innermost)) == 1
        return (
            has_one_article
            & self._inside(is_innermost)
            & ~in_boilerplate
            & (self.nodes.chars > 0)
        )

    def states(self, content_mask: np.ndarray) -> np.ndarray:
        """Return the state of every node, given a mask of content text nodes.

        Content starts at their lowest common container, and its ancestors are wrappers.
        """
        content_counts = self._total(content_mask)
        is_text_element = np.isin(
            self.nodes.kind,
            [
                ElementKind.TEXT,
                ElementKind.PARAGRAPH,
                ElementKind.TITLE,
                ElementKind.HEADING,
            ],
        )
        has_all_content = (
            content_counts == self._of_page(content_counts)
        ) & ~is_text_element
        is_wrapper = has_all_content & (self._total(has_all_content) > 1)
        states = np.where(is_wrapper, tree_model.WRAPPER, tree_model.CONTENT)
        return np.where(content_counts > 0, states, tree_model.BOILERPLATE)

    def _looks_like_furniture(self) -> np.ndarray:
        """Flag boilerplate by tag or name hint, except wrappers around the title or all text."""
        kind = self.nodes.kind
        is_candidate = (self.nodes.hint & Hint.FURNITURE.value > 0) | (
            kind == ElementKind.FORM
        )
        text_counts = self._total(kind == ElementKind.TEXT)
        has_title_and_body = (self._total(kind == ElementKind.TITLE) > 0) & (
            self._total(kind == ElementKind.PARAGRAPH) > 0
        )
        is_wrapper = has_title_and_body | (text_counts == self._of_page(text_counts))
        return (kind == ElementKind.FURNITURE) | (is_candidate & ~is_wrapper)

    def _densest(self, text_scores: np.ndarray) -> np.ndarray:
        """Flag the container on each page whose direct paragraphs have the highest text score."""
        parents = self._parents
        in_paragraph = np.isin(
            self.nodes.kind[parents],
            [ElementKind.PARAGRAPH, ElementKind.TITLE, ElementKind.HEADING],
        )
        totals = np.bincount(
            np.where(in_paragraph, parents[parents], parents),
            text_scores,
            len(text_scores),
        )
        return totals == np.maximum.reduceat(totals, self.roots)[self._page]

    def _relation(self, mask: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to the nodes selected by ``mask``.

        Distinguishes self, ancestor, descendant, following and preceding; 0 if none applies.
        """
        n_descendants = self._total(mask) - mask
        n_preceding = lengths_to_offsets(mask)[:-1]
        conditions = [
            mask & (n_descendants > 0),
            mask,
            n_descendants > 0,
            self._inside(mask & (n_descendants == 0)),
            self._inside(mask),
            n_preceding > self._of_page(n_preceding),
            self._of_page(n_descendants) > 0,
        ]
        return np.select(conditions, range(1, len(conditions) + 1))

    def _total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def _inside(self, mask: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(self._ends * mask) > self._numbers

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.roots][self._page]
