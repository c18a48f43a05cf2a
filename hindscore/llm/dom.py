"""Parse an HTML page into a tree of block elements and the text blocks they contain.

Inline markup, scripts and similar content are dropped here, so only the data needed for alignment is
shuffled. Parsing never fails and runs in linear time, even with unclosed or misnested tags.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
PROSE_TAGS = set(
    "p h2 h3 h4 h5 h6 pre blockquote li dt dd figure figcaption caption address hr".split()
)
CONTAINER_TAGS = set(
    "main article section div h1 ul ol dl table tr td th center details summary fieldset hgroup".split()
)
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
SKIPPED_TAGS = set(
    "script style title noscript template textarea select button svg iframe object canvas".split()
)
INLINE_TAGS = set("a span ins small b i u em strong font label sup sub".split())
# Maps a start tag to the elements it implicitly closes when one of them is the innermost open element.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead footer contentinfo "
    "sidebar side complementary widget related recommended share sharing social "
    "notice cookie cookies consent alert banner popup modal newsletter subscribe signup login search "
    "comment comments reply replies".split()
)
# Position and container words. They do not change the meaning of a boilerplate keyword, as in "ad-slot".
LAYOUT_WORDS = set(
    "site page main top bottom left right primary secondary inner outer inline global mobile desktop js is "
    "bar box block area section slot unit panel wrap wrapper container list item items thread form body text content "
    "link links button buttons icons tools post posts article articles entry stories user reader".split()
)
# These elements are often named after their topic, as in <section id="side-effects">.
TOPIC_NAMED_TAGS = set("main article section h1 h2 h3 h4 h5 h6".split())

# Element categories based on markup: no signal, boilerplate, or possible boilerplate.
PLAIN, MARKED, SUSPECT = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in SKIPPED_TAGS
}

# One (parent index, label, category) tuple per node.
Shape = tuple[tuple[int, str, int], ...]


class Block(NamedTuple):
    """A text block, such as a paragraph: its node index, its text, and the number of characters in links."""

    node: int
    text: str
    link_chars: int


class Page(NamedTuple):
    """A page's nodes and blocks, both in document order.

    Node 0 is the root. A label consists of the tag and the words of its class, id and role. Consecutive
    plain paragraphs, subheadings and list items are merged into a single ``#text`` node.
    """

    shape: Shape
    blocks: list[Block]


def _parse_attributes(attributes: str) -> tuple[list[list[str]], bool]:
    """Return the words in each of an element's class, id and role names, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    words = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    return words, is_hidden or "display:none" in values.get("style", "").replace(
        " ", ""
    )


def _matches_keywords(words: list[str], keywords: set[str]) -> bool:
    """Check that a name has a keyword and only boilerplate or layout words, to exclude names like "related-work"."""
    return not keywords.isdisjoint(words) and all(
        word in BOILERPLATE_WORDS or word in LAYOUT_WORDS for word in words
    )


def _classify_element(tag: str, names: list[list[str]]) -> int:
    if any(_matches_keywords(name, BOILERPLATE_WORDS) for name in names):
        return MARKED
    return (
        PLAIN
        if tag in TOPIC_NAMED_TAGS or BOILERPLATE_WORDS.isdisjoint(chain(*names))
        else SUSPECT
    )


def _is_unwanted_inline(attributes: str) -> bool:
    names, is_hidden = (
        _parse_attributes(attributes)
        if attributes and not attributes.endswith("/")
        else ([], False)
    )
    return is_hidden or any(_matches_keywords(name, ADVERT_WORDS) for name in names)


def _tokenize(source: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text segment with the tag that follows it, as (text, closing slash, tag, attributes)."""
    pos, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(source, pos):
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        yield source[pos : match.start()], closing, tag, attributes
        pos = match.end()
        if (
            tag in SKIPPED_TAGS
            and tag not in unclosed_tags
            and not closing
            and not attributes.endswith("/")
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(source, pos):
                pos = end_match.end()
            elif tag in ("script", "style"):
                pos = len(source)
            else:
                unclosed_tags.add(tag)
    yield source[pos:], "/", "p", ""


def parse(source: str | None) -> Page:
    """Parse a page into its block tree, decoding character references and collapsing whitespace."""
    nodes, blocks, open_tags, open_nodes = [(-1, "#root", PLAIN)], [], [""], [0]
    text_parts = []
    link_chars = 0
    in_link = False
    open_counts = defaultdict(int)
    # (tag, block depth) of the open inline ad or hidden element, and of any nested elements with the same tag.
    skip_stack = []

    def close_innermost() -> str:
        if skip_stack and skip_stack[0][1] == len(open_tags):
            skip_stack.clear()
        open_counts[open_tags[-1]] -= 1
        del open_nodes[-1]
        return open_tags.pop()

    for text, closing, tag, attributes in _tokenize(source or ""):
        if text and not skip_stack:
            text_parts.append(
                html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += len(text) * in_link
        if skip_stack and tag == skip_stack[0][0] and closing:
            skip_stack.pop()
        elif (
            tag == skip_stack[0][0]
            if skip_stack
            else tag in INLINE_TAGS and _is_unwanted_inline(attributes)
        ):
            skip_stack.append((tag, len(open_tags)))
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
        if not (tag in PROSE_TAGS or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS):
            continue

        if block_text := " ".join("".join(text_parts).split()):
            if nodes[-1] != (open_nodes[-1], "#text", PLAIN):
                nodes.append((open_nodes[-1], "#text", PLAIN))
            blocks.append(
                Block(len(nodes) - 1, block_text, min(link_chars, len(block_text)))
            )
        text_parts, link_chars = [], 0

        if closing:
            if open_counts[tag]:
                while close_innermost() != tag:
                    pass
                in_link = in_link and tag in PROSE_TAGS
            continue
        while open_tags[-1] in ("p", "h1") or open_tags[-1] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            close_innermost()
        if tag == "hr":
            continue
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        node = open_nodes[-1]
        category = (
            MARKED
            if is_hidden or tag in BOILERPLATE_TAGS
            else _classify_element(tag, names)
        )
        if category or tag not in PROSE_TAGS:
            nodes.append((node, " ".join([tag, *chain(*names)]), category))
            node = len(nodes) - 1
        open_counts[tag] += 1
        open_tags.append(tag)
        open_nodes.append(node)
    return Page(tuple(nodes), blocks)
