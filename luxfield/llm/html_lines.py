"""Extract one line of text per HTML block, skipping elements whose markup identifies them as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
LINKED_PROSE_TAGS = frozenset("h1 p".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure header hgroup main ol section summary table "
    "tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | {"br", "hr"}

# Tokens in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)

# Bit flags describing a text node's context.
DROPPED = 1
IN_ARTICLE = 2
IN_MAIN = 4
IN_PROSE = 8
IN_LINK = 16

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LAYOUT_MODIFIER = re.compile(r"(?:^|[-_])(?:has|with|no)[-_]")


def extract_text_lines(html: str) -> list[tuple[str, bool]]:
    """Return each block's text and whether it is marked up as article prose.

    Output is restricted to the page's ``article`` content if it has any, or else to its ``main`` content if present.
    """
    lines = list(_iter_text_blocks(html))
    for scope in (IN_ARTICLE, IN_MAIN):
        if scoped_lines := [
            (line, bool(flags & IN_PROSE)) for line, flags in lines if flags & scope
        ]:
            return scoped_lines
    return [(line, False) for line, _ in lines]


def _iter_text_blocks(html: str) -> Iterator[tuple[str, int]]:
    """Yield each block's text and context flags, skipping dropped blocks and link-only blocks outside the article.

    Unclosed and unmatched tags are tolerated.
    """
    stack = [("", 0)]
    open_tags = Counter()
    fragments = []
    is_link_only = True

    def close_tag(name: str) -> None:
        remaining = open_tags[name] - 1
        while open_tags[name] > max(remaining, 0):
            open_tags[stack.pop()[0]] -= 1

    # Five entries per tag: the preceding text and four capture groups. A sentinel <br> flushes the last block.
    parts = iter([*_MARKUP.split(html), None, "", "br", ""])
    for text, _, slash, tag, attributes in zip(*[parts] * 5):
        if text and not stack[-1][1] & DROPPED:
            fragments.append(unescape(text))
            flags = stack[-1][1]
            is_link_only = is_link_only and (
                flags & (IN_LINK | IN_ARTICLE | IN_MAIN) == IN_LINK or text.isspace()
            )
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS and fragments:
            if not is_link_only and (line := " ".join("".join(fragments).split())):
                yield line, flags
            fragments, is_link_only = [], True
        if slash:
            close_tag(tag)
        elif tag not in VOID_TAGS and not (
            attributes.endswith("/") and tag in CONTROL_TAGS
        ):
            if tag in BLOCK_TAGS and open_tags["p"]:
                close_tag("p")
            if tag in PROSE_TAGS and stack[-1][0] == tag != "blockquote":
                close_tag(tag)
            stack.append((tag, _get_context_flags(tag, attributes, *stack[-1])))
            open_tags[tag] += 1


def _get_context_flags(
    tag: str, attributes: str, parent_tag: str, parent_flags: int
) -> int:
    if tag == "main":
        return IN_MAIN | IN_PROSE | parent_flags & IN_ARTICLE
    tokens = (
        _extract_attribute_tokens(attributes)
        if attributes and tag not in ("html", "body")
        else frozenset()
    )
    # Keep headers inside an article, since they contain its title.
    is_page_header = (tag == "header" or "header" in tokens) and not parent_flags & (
        IN_ARTICLE | IN_MAIN
    )
    if (
        is_page_header
        or tag in BOILERPLATE_TAGS
        or tag in CONTROL_TAGS
        or "hidden" in tokens
        or tokens & BOILERPLATE_KEYWORDS
    ):
        return parent_flags | DROPPED
    if tag == "article":
        return parent_flags | IN_ARTICLE | IN_PROSE
    if (
        tag == "a"
        and "href" in attributes.lower()
        and parent_tag not in LINKED_PROSE_TAGS
    ):
        return parent_flags | IN_LINK
    if tag in CONTAINER_TAGS:
        return parent_flags & ~IN_PROSE
    return parent_flags | IN_PROSE if tag in PROSE_TAGS else parent_flags


def _extract_attribute_tokens(attributes: str) -> frozenset[str]:
    """Return the tokens in an element's class, id and role, plus ``hidden`` if the element is not displayed."""
    tokens = []
    for key, value in _ATTRIBUTE.findall(attributes.lower()):
        if key in ("class", "id", "role"):
            # Names like "has-sidebar" or "overflow-hidden" describe the layout rather than the element itself.
            for name in value.strip("\"'").split():
                if not _LAYOUT_MODIFIER.search(name):
                    tokens += re.findall("[a-z]+", name.replace("-hidden", ""))
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            tokens.append("hidden")
    return frozenset(tokens)
