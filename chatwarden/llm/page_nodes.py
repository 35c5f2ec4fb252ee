"""Parse the visible content of a web page into a tree of block elements with text leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, compress

Kind = IntEnum(
    "Kind",
    "ROOT TEXT ARTICLE MAIN DIVISION HEADER FURNITURE FORM HEADLINE HEADING PARAGRAPH LIST ITEM "
    "TABLE CELL FIGURE",
    start=0,
)
# A semantic hint derived from an element's class, id, role or visibility.
Cue = IntEnum("Cue", "NONE CONTENT HEADER FURNITURE HIDDEN", start=0)

# HTML block-level tags, grouped by purpose.
_BLOCK_TAGS = {
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.DIVISION: "center details div hgroup section",
    Kind.HEADER: "header",
    Kind.FURNITURE: "aside dialog footer menu nav",
    Kind.FORM: "fieldset form",
    Kind.HEADLINE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6 summary",
    Kind.PARAGRAPH: "address blockquote p pre",
    Kind.LIST: "dl ol ul",
    Kind.ITEM: "dd dt li",
    Kind.TABLE: "table tbody tfoot thead tr",
    Kind.CELL: "caption td th",
    Kind.FIGURE: "figcaption figure",
}
_KINDS = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"button", "input", "label", "select", "textarea"}
_SKIPPED_TAGS = _CONTROL_TAGS | set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
# For optional end tags: start tag -> (tags it implicitly closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}
# Common keywords in classes, ids and roles, from lowest to highest cue precedence.
_CUE_WORDS = {
    Cue.CONTENT: "article body content entry main post prose story text",
    Cue.HEADER: "head header masthead top topbar",
    Cue.FURNITURE: (
        "ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs "
        "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
        "dialog disclaimer discussion disqus foot footer gdpr legal login menu modal nav navbar "
        "navigation newsletter notice pager pagination popup promo recommended related replies "
        "reply respond responses search share sharing side sidebar signup social sponsor sponsored "
        "subscribe toolbar widget"
    ),
}
_CUES = {word: cue for cue, words in _CUE_WORDS.items() for word in words.split()}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes that describe the page's topic or layout rather than the element.
_IGNORED_NAME_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 256


@dataclass(slots=True)
class Node:
    """An element or text node. `parent` indexes the page's node list and is -1 for the root."""

    parent: int
    depth: int
    kind: Kind
    cue: Cue = Cue.NONE
    classes: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Malformed markup is tolerated."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but older versions of HTMLParser reject them.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return _prune_empty_nodes(builder.nodes)


def _prune_empty_nodes(nodes: list[Node]) -> list[Node]:
    """Drop elements with no descendant text, adding their form control counts to their parents."""
    keep_mask = [node.kind in (Kind.ROOT, Kind.TEXT) for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        if keep_mask[index]:
            keep_mask[node.parent] = True
        else:
            nodes[node.parent].controls += node.controls
    new_indices = [0, *accumulate(keep_mask)]
    for node in nodes[1:]:
        node.parent = new_indices[node.parent]
    return list(compress(nodes, keep_mask))


@lru_cache(maxsize=4096)
def _cue_from_names(names: str) -> Cue:
    words = _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
    return max((_CUES.get(word.lower(), Cue.NONE) for word in words), default=Cue.NONE)


def _cue_from_attributes(attributes: dict[str, str | None]) -> Cue:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return Cue.HIDDEN
    names = (attributes.get(name) or "" for name in ("class", "id", "role", "itemprop"))
    return _cue_from_names(" ".join(names))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, 0, Kind.ROOT)]
        # Stack of open elements: (tag, index of the parent node for its text, is_visible).
        self._open = [("", 0, True)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        kind = _KINDS.get(tag)
        if kind or tag in ("br", "hr"):
            self._end_run()
        if kind and self._open_tags["p"]:
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        _, parent, is_visible = self._open[-1]
        self.nodes[parent].controls += tag in _CONTROL_TAGS
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        cue = _cue_from_attributes(attributes) if attributes else Cue.NONE
        is_visible = is_visible and tag not in _SKIPPED_TAGS and cue != Cue.HIDDEN
        if kind and is_visible:
            parent = self._add(parent, kind, cue, attributes.get("class") or "")
        self._open.append((tag, parent, is_visible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_run()

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._run.append(data)
            self._link_chars += len(data) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_run()

    def _add(
        self, parent: int, kind: Kind, cue: Cue = Cue.NONE, classes: str = ""
    ) -> int:
        if self.nodes[parent].depth >= _MAX_DEPTH and kind != Kind.TEXT:
            parent = self.nodes[parent].parent
        self.nodes.append(
            Node(parent, self.nodes[parent].depth + 1, kind, cue, classes)
        )
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            node = self.nodes[self._add(self._open[-1][1], Kind.TEXT)]
            node.text, node.link_chars = text, min(self._link_chars, len(text))
        self._run, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in _KINDS:
                self._end_run()
            closed_tag, _, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _close_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        for tag, _, _ in self._open[:-_MAX_DEPTH:-1]:
            if tag in tags_to_close:
                self._close(tag)
            if tag in tags_to_close or tag in boundary_tags:
                return
