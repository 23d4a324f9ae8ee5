"""Tokenize HTML into tags and text in linear time.

The standard library's parser rescans to the end of the page for every unclosed tag or comment, so
one malformed page could stall a task. Here, as in a browser, the end of input closes them.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
    | (?P<slash> /? ) (?P<tag> [A-Za-z] [^\s/>]* )
      (?P<attributes> (?: [^>=]+ | = \s* (?: "[^"]*" | '[^']*' )? )* ) >?
    | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""[\s"']?/""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# Inside raw text elements, only the element's own end tag is treated as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in ("script", "style")
}


class StartTag(NamedTuple):
    tag: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    tag: str


def tokenize_html(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags with lowercased names and unescaped text, skipping comments and declarations."""
    html = _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            yield unescape(html[pos : markup.start()])
        pos = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        attributes = markup["attributes"]
        if not markup["slash"]:
            pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            yield StartTag(
                tag, {name.lower(): value.strip("\"'") for name, value in pairs}
            )
        if markup["slash"] or _SELF_CLOSING_PATTERN.fullmatch(attributes[-2:]):
            yield EndTag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    yield unescape(html[pos:])
