"""Per-node feature extraction for the tree model.

Features do not depend on the words in the text, so a trained model is language-independent.
"""

from collections.abc import Sequence

import numpy as np

from chatwarden.llm.arrays import run_offsets, run_ids
from chatwarden.llm.page_nodes import Cue, Kind, parse_page
from chatwarden.llm.tree_model import Forest

# Possible relations of a node to an anchor: no anchor, ancestor, self, child, deeper descendant,
# preceding sibling subtree, following sibling subtree, or other.
_RELATIONS = 8
# The cardinality of each feature, in the order used by `ParsedPages.features`.
_SIZES = (
    len(Kind) * 3,
    len(Cue) * 3,
    *[_RELATIONS] * 3,
    5 * 3,
    5 * 2,
    4,
    4,
    4,
    4,
    2,
    2,
    3,
)
N_FEATURES = sum(_SIZES)
FEATURES_PER_NODE = len(_SIZES)
_CONTAINERS = (Kind.ROOT, Kind.ARTICLE, Kind.MAIN, Kind.DIVISION, Kind.FORM, Kind.CELL)


class ParsedPages:
    """A batch of parsed pages represented as a single forest."""

    def __init__(self, htmls: Sequence[str]):
        parsed = [parse_page(html) for html in htmls]
        nodes = [node for page in parsed for node in page]
        self.texts = [node.text for node in nodes]
        self.sizes = np.array([len(page) for page in parsed])
        self.roots, self.page = run_offsets(self.sizes)[:-1], run_ids(self.sizes)
        parents, depths, self._kinds = np.array(
            [(n.parent, n.depth, n.kind) for n in nodes]
        ).T
        node_stats = np.array(
            [(n.cue, len(n.text), n.link_chars, n.controls) for n in nodes]
        )
        self._cues, self._chars, self._links, self._controls = node_stats.T
        self._classes = np.array([node.classes for node in nodes], object)
        self.forest = Forest(
            np.where(parents < 0, -1, parents + self.roots[self.page]), depths
        )
        self.is_text = self._kinds == Kind.TEXT
        self._is_furniture = np.isin(self._kinds, (Kind.FURNITURE, Kind.FORM))
        self._is_furniture |= self._cues == Cue.FURNITURE
        self._ends = np.arange(len(nodes)) + self.forest.sum_below(np.ones(len(nodes)))

    def features(self) -> np.ndarray:
        """Return each node's active feature indices, with shape `[node, FEATURES_PER_NODE]`."""
        kinds = self._kinds
        cues = self._cues
        sum_subtree = self.forest.sum_below
        chars = sum_subtree(self._chars)
        link_chars = sum_subtree(self._links)
        blocks = sum_subtree(self.is_text)
        has_headline = sum_subtree(kinds == Kind.HEADLINE) > 0
        core, landmark, headline = self._anchors(has_headline)
        core_relation = self._relation_to(core)
        # 0 for the core container and its ancestors, 1 for its descendants, 2 otherwise.
        region = np.select(
            [np.isin(core_relation, (1, 2)), np.isin(core_relation, (3, 4))], [0, 1], 2
        )
        prose_chars = chars - link_chars
        prose_ratio = prose_chars / np.maximum(prose_chars[self.roots][self.page], 1)
        link_density = np.digitize(
            link_chars / np.maximum(chars, 1), [0.01, 0.3, 0.6, 0.9]
        )
        is_header = (kinds == Kind.HEADER) | (cues == Cue.HEADER)
        has_copyright = sum_subtree(np.array(["©" in text for text in self.texts])) > 0
        # If an article does not start with a heading, one directly before it is likely its title.
        in_heading = (
            self.forest.sum_above(np.isin(kinds, (Kind.HEADLINE, Kind.HEADING))) > 0
        )
        texts_before = np.cumsum(self.is_text) - self.is_text
        article_start = texts_before[np.where(landmark < 0, core, landmark)][self.page]
        is_untitled = ~np.append(in_heading[self.is_text], True)[article_start]
        is_preceding_heading = (
            (blocks == 1)
            & (texts_before + 1 == article_start)
            & (sum_subtree(in_heading) > 0)
        )
        columns = [
            kinds * 3 + region,
            cues * 3 + region,
            core_relation,
            self._relation_to(landmark),
            self._relation_to(headline),
            link_density * 3 + np.where(self.is_text, 0, 1 + (blocks > 1)),
            np.digitize(prose_ratio, [1e-9, 0.1, 0.4, 0.8]) * 2 + (region == 1),
            np.digitize(chars / np.maximum(blocks, 1), [1, 25, 100]),
            is_header * 2 + has_headline,
            (sum_subtree(self._controls) > 0) * 2 + (region == 0),
            has_copyright * 2 + (region == 2),
            (self._classes != "")
            & (self._classes == self._classes[core][self.page])
            & (region == 2),
            self.forest.sum_above(self._is_furniture & (region != 0)) > 0,
            is_preceding_heading * (1 + is_untitled),
        ]
        return np.column_stack(columns) + run_offsets(_SIZES)[:-1]

    def _anchors(self, has_headline: np.ndarray) -> list[np.ndarray]:
        """Return three anchor nodes for locating each page's article, using -1 where absent.

        The anchors are the core (the container with the most direct prose), the landmark (the
        innermost enclosing element marked as content) and the headline.
        """
        kinds = self._kinds
        cues = self._cues
        forest = self.forest
        has_content_hint = np.isin(kinds, (Kind.ARTICLE, Kind.MAIN)) | (
            cues == Cue.CONTENT
        )
        weights = 1e-4 ** np.minimum(forest.sum_above(self._is_furniture), 8)
        weights *= 3.0 ** np.minimum(forest.sum_above(has_content_hint), 3)
        is_container = np.isin(kinds, _CONTAINERS)
        # Treat a single-block wrapper with no content hint as a paragraph, not a container.
        is_container &= (
            (forest.sum_below(self.is_text) > 1)
            | has_content_hint
            | (kinds == Kind.ROOT)
        )
        prose_scores = weights * (self._chars - self._links)
        for level in reversed(forest.levels):
            forest.add_to_parents(
                prose_scores, level, prose_scores[level] * ~is_container[level]
            )
        core = self._best(
            prose_scores * is_container * (1 + has_headline * (kinds != Kind.ROOT))
        )
        core_relation = self._relation_to(core)
        landmark = self._best(
            has_content_hint * np.isin(core_relation, (1, 2)) * forest.depths
        )
        proximity = 1 / (1 + np.abs(np.arange(len(kinds)) - core[self.page]))
        return [
            core,
            landmark,
            self._best((kinds == Kind.HEADLINE) * weights * proximity),
        ]

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return each page's first highest-scoring node, or -1 if no score is positive."""
        best = np.lexsort([-scores, self.page])[self.roots]
        return np.where(scores[best] > 0, best, -1)

    def _relation_to(self, anchors: np.ndarray) -> np.ndarray:
        nodes = np.arange(len(self.page))
        anchor = anchors[self.page]
        ends = self._ends
        parent = self.forest.parents[anchor]
        cases = [
            anchor < 0,
            (nodes < anchor) & (anchor < ends),
            nodes == anchor,
            self.forest.parents == anchor,
            (anchor < nodes) & (nodes < ends[anchor]),
            (parent < nodes) & (nodes < anchor),
            (anchor < nodes) & (nodes < ends[parent]),
        ]
        return np.select(cases, range(len(cases)), len(cases))
