"""An HTML tokenizer that runs in linear time, even on malformed input.

The standard library parser takes quadratic time on unterminated tags, so one page could stall a
task for hours. Like a browser, this tokenizer extends unterminated markup to the end of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")

# Raw text elements: their content is neither parsed as markup nor emitted as text.
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Truncate to eight digits, which already exceeds the Unicode range. Python's int() raises on
# strings with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def tokenize_html(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield ``START`` (tag and attributes), ``END`` (tag) and ``TEXT`` (decoded text) tokens."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), {}
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["slash"]:
            yield END, tag, {}
        elif tag:
            yield START, tag, _parse_attributes(match["attributes"])
            if _SELF_CLOSING.search(match["attributes"][-2:]):
                yield END, tag, {}
            elif tag in _END_OF_RAW_TEXT:
                pos = _END_OF_RAW_TEXT[tag].search(html, pos).start()
    yield TEXT, _decode_entities(html[pos:]), {}
