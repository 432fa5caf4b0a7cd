"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped first: every block of text becomes a line. What stands in scripts, forms,
menus, adverts and the like is left out, and links and text outside a marked article don't
weigh. Summed over sliding windows of lines, the article stands out as a surge of text that
ends where the windows run dry. What lies between surge and dive is the main text, down to
its shortest line.
"""

import functools
import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.workers import ship_package

RESULT = "struct<text: string, n_chars: bigint>"

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is not text of the page.
SILENT = frozenset("script style template noscript noframes iframe object svg math canvas audio video head title textarea select datalist".split())
#: Elements that hold what surrounds an article. Before and behind the first three, the text ends.
BORDERS = frozenset("nav header footer".split())
FURNITURE = BORDERS | frozenset("menu aside form button dialog search fieldset".split())
#: Elements that the next one of their kind ends.
SIBLINGS = frozenset("p li dt dd option tr td th".split())
#: Words that name such an element in its class, id or role.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promoted promotion related respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Beside these, the same words only describe the article: `has-sidebar`, `entry-header`.
DESCRIBING = frozenset("has with no without open closed enabled article entry post story content".split())

# A comment, a declaration, or a tag with its attributes. No byte is tried in more than a few ways, however broken the page is.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|(?:[^-]|-(?!->))*+(?:-->)?)|[!?][^>]*+>?"
    r"|(?P<end>/)?(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"'=]|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[=\"'])*+)>?)"
)
_NAMED = re.compile(r"(?<![^\s\"'/])(class|id|role|itemprop|hidden|aria-hidden)(?![^\s=/])(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++))?", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_IMPRINT = re.compile(r"©|\(c\)|copyright\b", re.IGNORECASE)


@functools.lru_cache(1 << 14)
def _role(name: str, attributes: str) -> tuple[bool, int]:
    """Whether an element holds what surrounds an article, and whether it is marked as article (2) or main content (1)."""
    aside, marked = name in FURNITURE, {"article": 2, "main": 1}.get(name, 0)
    for key, value in _NAMED.findall(attributes) if name not in ("html", "body") else ():
        key, value = key.lower(), value.strip("\"'")
        if (key, value.lower()) in (("role", "article"), ("itemprop", "articleBody".lower())):
            marked = 2
        elif (key, value.lower()) == ("role", "main"):
            marked = max(marked, 1)
        elif key in ("class", "id", "role"):
            for one in value.split():
                parts = {part.lower() for part in _NAME_PARTS.findall(one)}
                aside = aside or not parts.isdisjoint(FURNITURE_NAMES) and parts.isdisjoint(DESCRIBING)
        elif key != "itemprop":
            aside = aside or value.lower() in ("", "hidden", "true")
    return aside, marked


def page_lines(page: str, forms: bool = False) -> tuple[list[str], np.ndarray]:
    """The lines of a page and how much text each weighs; with `forms`, text in forms counts like any other."""
    lines, weights, marks = [], [], []
    parts: list[str] = []
    #: Open elements that matter: name, whether inside what surrounds the article, and how it is marked.
    opened: list[tuple[str, bool, int]] = []
    names: Counter[str] = Counter()
    aside, marked, linked, at = False, 0, 0, 0

    def add(text: str, weight: int) -> None:
        lines.append(text)
        weights.append(weight)
        marks.append(marked)

    def end_line() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            # In a marked article every line weighs, also one that is all links.
            add(text, max(len(text) - linked, int(marked > 0)) if marked or not _IMPRINT.match(text) else 0)
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        nonlocal aside, marked
        for name, _, _ in opened[place:]:
            names[name] -= 1
        del opened[place:]
        _, aside, marked = opened[-1] if opened else ("", False, 0)

    def find(name: str, through: bool) -> int | None:
        """The place of the innermost open element of a name, behind other blocks only if `through`."""
        for place in range(len(opened) - 1, -1, -1) if names[name] else ():
            if opened[place][0] == name:
                return place
            if not through and opened[place][0] in BLOCKS:
                return None
        return None

    while at < len(page):
        start = page.find("<", at)
        tag = _MARKUP.match(page, start) if start >= 0 else None
        behind = start + (tag is None) if start >= 0 else len(page)
        if behind > at and not aside:
            parts.append(page[at:behind])
            linked += (behind - at) * (names["a"] > 0)
        at = tag.end() if tag else behind
        name = tag["name"].lower() if tag and tag["name"] else ""
        if name in SILENT:
            if not tag["end"] and not tag["attributes"].endswith("/"):
                closing = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(page, at)
                if closing or name != "head":
                    at = closing.end() if closing else len(page)
            parts.append(" ")
        elif name == "br":
            parts.append(" ")
        elif name:
            if name in BLOCKS:
                end_line()
            if tag["end"]:
                place = find(name, name in BLOCKS)
                if place is not None:
                    close(place)
                continue
            if name in SIBLINGS and (place := find(name, False)) is not None:
                close(place)
            own_aside, own_mark = (False, 0) if name == "a" else _role(name, tag["attributes"])
            if name == "form" and forms or name == "header" and marked:
                own_aside = False
            if own_aside and not aside and not marked:
                for _ in range(3 if name in BORDERS else 1):
                    add("", 0)
            if name in BLOCKS and name != "hr" or name == "a" or own_aside and not tag["attributes"].endswith("/"):
                aside, marked = aside or own_aside, max(marked, own_mark)
                opened.append((name, aside, marked))
                names[name] += 1
    end_line()
    marks = np.array(marks, np.int64)
    return lines, np.where(marks == marks.max(initial=0), np.array(weights, np.int64), 0)


def between_surge_and_dive(weights: np.ndarray, window: int = 3, least: int = 80) -> tuple[int, int]:
    """First and last+1 line of the main text.

    Text surges where the sum of `window` lines reaches `least`, or half of the largest sum if
    that is less. From there the text reaches back and ahead to the nearest dives, which are
    `window` lines without any weight. Of several such stretches the one with the most text counts.
    """
    filled = np.flatnonzero(weights)
    if not len(filled):
        return 0, 0
    dives = np.flatnonzero(np.diff(filled) > window)
    starts, ends = filled[np.append(0, dives + 1)], filled[np.append(dives, len(filled) - 1)] + 1
    total = np.concatenate([[0], np.cumsum(weights)])
    sums = total[np.minimum(np.arange(len(weights)) + window, len(weights))] - total[:-1]
    surges = np.maximum.reduceat(sums, starts) >= min(least, sums.max() / 2)
    best = int(np.where(surges, total[ends] - total[starts], -1).argmax())
    return int(starts[best]), int(ends[best])


def main_text(page: str) -> str:
    """The main text of a page: its blocks in page order, joined by line feeds."""
    lines, weights = page_lines(page)
    if not weights.any():
        # Some sites wrap their pages in a form.
        lines, weights = page_lines(page, forms=True)
    first, behind = between_surge_and_dive(weights)
    return "\n".join(line for line in lines[first:behind] if line)


def _extracted(pages: pa.Array) -> pa.Array:
    texts = [main_text(page.as_py() or "") for page in pages]
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["text", "n_chars"])


def extract_main_text(page: Column) -> Column:
    """A struct of `text`, the main text of a column of HTML pages, and `n_chars`, its code points.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line feeds. A null counts as an empty page; pages without text, empty ones
    included, give an empty text. Each page is read for itself and whole, so repeated rows give
    repeated texts and a very long page costs time in proportion.
    """
    return F.arrow_udf(_extracted, RESULT)(page)
