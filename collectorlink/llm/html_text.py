"""Main text of web pages by two passes over their blocks.

The markup is cut into blocks at block-level tags.  The first pass decides the
clear blocks from their length, the share of common words and the share of
text inside links; blocks in menus, footers, adverts, forms, comments and the
like are boilerplate whatever they say.  The second pass gives each undecided
(mostly short) block the label of its nearest decided neighbour.  Where a page
marks its article (``article`` or ``main``), only blocks inside it can be main
text, and undecided blocks there look for neighbours inside it.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from collectorlink.llm.common import common_words

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|template|noscript|svg|iframe|textarea|title|select)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
BOILERPLATE_TAGS = frozenset("head nav footer aside form button menu dialog".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb"
    " breadcrumbs sidebar footer comment comments respond disqus cookie cookies consent notice popup modal overlay"
    " newsletter subscribe share sharing social related recommended widget login signup pagination copyright"
    " disclaimer".split()
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
WORD = re.compile(r"[^\W\d_]+")

SHORT = 70  # characters below which a block says too little to be judged alone
LINKED = 0.3  # share of linked text above which a block is a list of links
TEXTUAL = 0.2  # share of common words from which a block reads as running text

GOOD, BAD, UNDECIDED = 1, -1, 0


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    for m in ATTRIBUTE.finditer(attributes):
        value = (m[2] or m[3] or m[4] or "").lower()
        names = BOILERPLATE_ROLES if m[1].lower() == "role" else BOILERPLATE_NAMES
        if any(part in names for part in re.split(r"[^a-z]+", value)):
            return True
    return False


def blocks(html: str) -> list[tuple[str, int, bool, bool]]:
    """``(text, characters inside links, boilerplate, in article)`` of each block with text."""
    found: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []
    boiler = article = in_link = False

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, len(" ".join(unescape("".join(linked)).split())), boiler, article))
        parts.clear()
        linked.clear()

    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            if in_link:
                linked.append(parts[-1])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        if tag == "br":
            parts.append(" ")
        if tag in INLINE and not (m[4] and _is_boilerplate(tag, m[4], article)):
            if m[2] and any(t == tag for t, _, _ in open_tags[-1:]):
                close_block()
                open_tags.pop()
                boiler, article = open_tags[-1][1:] if open_tags else (False, False)
            continue
        close_block()
        if m[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
        elif tag not in VOID:
            if tag in SELF_CLOSING and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            above = open_tags[-1][1:] if open_tags else (False, False)
            open_tags.append((tag, above[0] or _is_boilerplate(tag, m[4], above[1]), above[1] or tag in ("article", "main")))
        boiler, article = open_tags[-1][1:] if open_tags else (False, False)
        if tag != "a":
            in_link = False
    parts.append(html[at:])
    close_block()
    return found


def classify(found: list[tuple[str, int, bool, bool]], common: frozenset[str]) -> list[int]:
    """First pass: the blocks that their own figures decide."""
    marked = any(article and not boiler for _, _, boiler, article in found)
    labels = []
    for text, linked, boiler, article in found:
        if boiler or (marked and not article):
            labels.append(BAD)
            continue
        words = WORD.findall(text.lower())
        textual = len(words) > 0 and sum(w in common for w in words) / len(words) >= TEXTUAL
        if linked > LINKED * len(text):
            labels.append(UNDECIDED if article else BAD)
        elif len(text) < SHORT:
            labels.append(UNDECIDED)
        else:
            labels.append(GOOD if textual else UNDECIDED if article else BAD)
    return labels


def inherit(labels: list[int], inside: list[bool]) -> list[int]:
    """Second pass: undecided blocks take the label of the nearest decided block.

    Main text wins between two equally near ones.  Blocks of a marked article only look inside it; an
    article without any decided block is main text as a whole.
    """
    before, after = [(BAD, 1 << 60)] * len(labels), [(BAD, 1 << 60)] * len(labels)
    for out, order in ((before, range(len(labels))), (after, range(len(labels) - 1, -1, -1))):
        last, distance = {True: GOOD, False: BAD}, {True: 1 << 50, False: 1 << 50}
        for i in order:
            distance = {k: v + 1 for k, v in distance.items()}
            if labels[i]:
                last[inside[i]], distance[inside[i]] = labels[i], 0
            out[i] = (last[inside[i]], distance[inside[i]])
    return [own or (b[0] if b[1] < a[1] else a[0] if a[1] < b[1] else max(a[0], b[0])) for own, b, a in zip(labels, before, after)]


def main_text(html: str | None, common: frozenset[str] = frozenset(common_words())) -> str:
    """The main text of one page: its main blocks in page order, joined by a space."""
    found = blocks(html or "")
    labels = classify(found, common)
    clean = [article and not boiler for _, _, boiler, article in found]
    return " ".join(text for (text, *_), label in zip(found, inherit(labels, clean)) if label == GOOD)


def extract_text(html: Column) -> Column:
    """Column with the main text of each page; null and pages without any give ''."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extracted(html)
