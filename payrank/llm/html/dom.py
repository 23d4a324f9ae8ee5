"""Parse possibly malformed HTML into a tree of block nodes with text runs as leaves.

Inline elements are merged into their text run, so bold text or a span never affects density.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from payrank.llm.html.markup import EndTag, StartTag, tokenize_html


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")

# Block elements that are part of the body text, followed by those that act as containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | _parse_name_set(
    "address blockquote dd dl dt figcaption figure li ol p pre ul"
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _parse_name_set(
    """article aside caption center details dialog div fieldset footer form header hgroup hr
    legend main menu nav search section summary table tbody td tfoot th thead tr"""
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_name_set(
    """audio button canvas datalist iframe label noframes noscript object script select style svg
    template textarea title video"""
)

# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}

# Boilerplate elements, and the keywords that indicate boilerplate in a role, class or id.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form menu nav search")
_BOILERPLATE_KEYWORDS = _parse_name_set(
    """ad adbox ads adsbygoogle adslot adunit advert advertisement advertising adverts alert
    alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu menubar modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sharing
    sidebar sidenav signup social sponsor sponsored subscribe toolbar topbar topnav"""
)
_ARTICLE_KEYWORDS = _parse_name_set("article entry post story")

# Classes and ids are only hints, so they just down-weight a density. A label made up entirely of
# boilerplate keywords gets this weight; mixed ones (`related-work`, `ad-free`) lose far less.
MIN_NODE_WEIGHT = 0.01

# Sentinel for a line break within a text run: a whitespace character pages do not otherwise use.
_LINE_BREAK_MARKER = "\v"

_LABEL_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Labels such as `has-sidebar` or `tag-cookies` describe the page or its topic, not the element.
_TOPIC_LABEL_PATTERN = re.compile(
    r"(?<![a-z])(category|has|no|tag|topic|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text run if `text` is set. Its subtree is `nodes[number:end]`.

    Character and tag counts cover the whole subtree, both in total and within links.
    `is_furniture` marks boilerplate.
    """

    number: int
    tag: str
    parent: "Node | None" = field(default=None, repr=False)
    classes: str = ""
    text: str = ""
    is_furniture: bool = False
    weight: float = 1.0
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML and return all nodes in document order, starting with the body."""
    builder = _TreeBuilder()
    for token in tokenize_html(html):
        match token:
            case StartTag(tag, attributes):
                builder.open(tag, attributes)
            case EndTag(tag):
                builder.close(tag)
            case text:
                builder.add_text(text)
    builder.end_run()
    for node in reversed(builder.nodes):
        node.end = max(node.end, node.number + 1)
        if parent := node.parent:
            parent.end = max(parent.end, node.end)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (not node.text)
            parent.link_tags += node.link_tags
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    tag: str
    block: Node
    is_unseen: bool = False
    in_link: bool = False
    in_story: bool = False
    in_code: bool = False
    text_weight: float = 1.0


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, "body")]
        self.stack = [_OpenElement("body", self.nodes[0])]
        self.depths = defaultdict(list)
        self.pieces = []
        self.link_chars = 0
        self.link_tags = 0
        self.run_weight = 0.0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self.close("a")
            self.link_tags += 1
        elif tag == "br" and not self.stack[-1].is_unseen:
            self._break_line()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        parent = self.stack[-1]
        block = parent.block
        is_boilerplate = _is_boilerplate(tag, attributes, parent)
        is_ignored = parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        text_weight = min(
            parent.text_weight, _compute_label_weight(tag, attributes, parent)
        )
        if tag in _BLOCK_TAGS and not is_ignored:
            block = Node(len(self.nodes), tag, block, attributes.get("class", ""))
            block.is_furniture, block.weight, text_weight = (
                is_boilerplate,
                text_weight,
                1.0,
            )
            self.nodes.append(block)
        elif is_boilerplate:
            is_ignored = True
        in_link = parent.in_link or tag == "a" and "href" in attributes
        in_article = parent.in_story or tag in ("article", "main")
        in_code = parent.in_code or tag in ("code", "pre")
        self.depths[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(
                tag, block, is_ignored, in_link, in_article, in_code, text_weight
            )
        )

    def close(self, tag: str) -> None:
        if not self.depths[tag]:
            if tag in _BLOCK_TAGS:
                self.end_run()
            return
        depth = self.depths[tag][-1]
        element = self.stack[depth]
        # Closing a formatting-only element does not close a block that was opened inside it.
        is_formatting = element[1:] == self.stack[depth - 1][1:]
        if is_formatting and element.block is not self.stack[-1].block:
            return
        if self.stack[depth - 1].block is not self.stack[-1].block:
            self.end_run()
        while len(self.stack) > depth:
            self.depths[self.stack.pop().tag].pop()

    def add_text(self, data: str) -> None:
        element = self.stack[-1]
        if not element.is_unseen:
            self.pieces.append(data)
            if visible_chars := len(data.strip()):
                self.link_chars += visible_chars * element.in_link
                self.run_weight = max(self.run_weight, element.text_weight)

    def end_run(self) -> None:
        """Flush the buffered text as a leaf of the innermost block."""
        if text := " ".join("".join(self.pieces).split()):
            run = Node(
                len(self.nodes), "", self.stack[-1].block, text=text, chars=len(text)
            )
            run.link_chars = min(self.link_chars, run.chars)
            run.tags = run.link_tags = self.link_tags
            run.weight = self.run_weight
            self.nodes.append(run)
        self.pieces, self.link_chars, self.link_tags, self.run_weight = [], 0, 0, 0.0

    def _end_implied(self, tag: str) -> None:
        if self.stack[-1].is_unseen:
            if self.stack[-1].tag == tag and tag in ("p", *_IMPLIED_END_TAGS):
                self.close(tag)
            return
        self.end_run()
        while (
            open_tag := self.stack[-1].block.tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(open_tag)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the run on a second consecutive one."""
        significant = (
            piece
            for piece in reversed(self.pieces)
            if piece == _LINE_BREAK_MARKER or piece.strip()
        )
        if next(significant, None) == _LINE_BREAK_MARKER:
            self.end_run()
        else:
            self.add_text(_LINE_BREAK_MARKER)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: _OpenElement) -> bool:
    """Return whether the markup declares the element boilerplate. Article headers are content."""
    if parent.in_code and tag not in _BLOCK_TAGS:
        return False
    return (
        tag in _BOILERPLATE_TAGS
        or (
            tag == "header"
            and not parent.in_story
            and _lacks_article_keywords(attributes)
        )
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role", "").lower() in _BOILERPLATE_KEYWORDS
    )


def _compute_label_weight(
    tag: str, attributes: dict[str, str], parent: _OpenElement
) -> float:
    """Compute a density weight from the boilerplate keywords in the element's class and id.

    Classes inside code (syntax highlighting) and heading ids (which repeat the text) are ignored.
    """
    labels = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
    if labels == " " or parent.in_code and tag not in _BLOCK_TAGS:
        return 1.0
    may_be_page_header = not parent.in_story and _lacks_article_keywords(attributes)
    keyword_ratio = 0.0
    for words in filter(
        None, map(_tokenize_label, _TOPIC_LABEL_PATTERN.sub("", labels).split())
    ):
        keyword_count = sum(word in _BOILERPLATE_KEYWORDS for word in words)
        keyword_count += may_be_page_header * words.count("header")
        keyword_ratio = max(keyword_ratio, keyword_count / len(words))
    return 1 - (1 - MIN_NODE_WEIGHT) * keyword_ratio**2


def _lacks_article_keywords(attributes: dict[str, str]) -> bool:
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return _ARTICLE_KEYWORDS.isdisjoint(_tokenize_label(labels))


def _tokenize_label(label: str) -> list[str]:
    return list(map(str.lower, _LABEL_WORD_PATTERN.findall(label)))
