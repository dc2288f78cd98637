"""Main text of web pages by tag-path ratios.

All blocks of text that share the tags from the page's root down to them form one tag path. Articles
put much text and punctuation into each block of a few paths; menus, notices and lists of links do not.
Each path's text length and punctuation per block are smoothed over the blocks beside them, fused into
one score and held against a threshold relative to the page's best path. The node that joins all chosen
paths contributes all its blocks: the article or main element around them, else their closest common
ancestor. So headings, lists, tables and short sections stay with their article, and so does an h1 right beside
the content where no article or main element says what belongs to it.

Elements that declare themselves page furniture (nav, footer, aside, forms, scripts, or a class or id
such as "sidebar" or "reader-comments") never count. Time and memory are in proportion to the page, however deep
or broken its markup is. Null, empty or textless pages give an empty string, markup
that is cut off or badly nested is read as far as it goes, and no text is shortened.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A path is chosen from this share of the best path's score.
CHOSEN_SHARE = 0.5
#: Weights of the blocks before, at and after a block when scores are smoothed.
SMOOTHING = (0.25, 0.5, 0.25)

#: Elements whose text is never part of an article.
FURNITURE = frozenset("nav footer aside form button select option menu dialog head template iframe object svg audio video canvas".split())
#: Names that mark page furniture as a class, id or role.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert alerts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer menu nav navbar navigation newsletter notice popup promo related share sharing"
    " respond sidebar skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that mean furniture whatever they are joined to, but for words like "has" that speak of something else.
ALWAYS_FURNITURE = frozenset("advert advertisement advertising comments disqus sponsored".split())
SPEAKS_OF = frozenset("has no show with without".split())
#: Words that leave such a name its meaning when joined to it, as in "site-footer" or "related-posts".
PLACE_WORDS = frozenset(
    "area article articles bar block blog bottom box btn button buttons container content entry form global google group"
    " header icon icons inner item items left link links list main mobile module outer page panel post posts primary right"
    " secondary section signup site slot text title top trail unit wrap wrapper".split()
)
#: Elements whose id is often made from their title, whatever that is about.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
#: An element of these kinds ends an open one of the same group.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


def _names_furniture(name: str) -> bool:
    """Whether a whole name means furniture: "related-posts" does, "related-work" and "has-sidebar" do not."""
    words = {word for word in re.split(r"[\W\d_]+", name) if len(word) > 1}
    if not ALWAYS_FURNITURE.isdisjoint(words):
        return SPEAKS_OF.isdisjoint(words)
    return not FURNITURE_WORDS.isdisjoint(words) and words <= FURNITURE_WORDS | PLACE_WORDS


def _is_furniture(tag: str, rest: str, inside_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "main", "article") or "=" not in rest:
        return False
    named = ((kind.lower(), "".join(values).lower()) for kind, *values in _NAMED.findall(rest))
    return any(_names_furniture(name) for kind, names in named if kind != "id" or tag not in TITLED for name in names.split())


@dataclass
class Outline:
    """The elements of a page, each after its parent, and the blocks of text outside page furniture.

    Element 0 is the page. Elements with the same tags down to them share a path.
    """

    parents: list[int]
    tags: list[str]
    paths: list[int]
    blocks: list[tuple[int, str]]  # the element that holds each block, and its text


def outline(page: str) -> Outline:
    found = Outline([0], [""], [0], [])
    path_of: dict[tuple[int, str], int] = {}
    text: list[str] = []
    stack: list[tuple[int, bool]] = [(0, False)]  # open elements and whether they are furniture
    opened: Counter[str] = Counter()
    hidden, at = 0, 0

    def end_block():
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined and not hidden:
            found.blocks.append((stack[-1][0], joined))

    def close(tags: set[str], barrier: frozenset[str] = frozenset()):
        nonlocal hidden
        if not any(opened[tag] for tag in tags):
            return
        depth = len(stack) - 1
        while found.tags[stack[depth][0]] not in tags:
            if found.tags[stack[depth][0]] in barrier:
                return
            depth -= 1
        for element, furniture in stack[depth:]:
            opened[found.tags[element]] -= 1
            hidden -= furniture
        del stack[depth:]

    size = len(page)
    page += ">"  # ends a tag that is cut off
    for markup in _MARKUP.finditer(page):
        if not hidden:
            text.append(page[at:markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        furniture = not markup["end"] and not opened["pre"] and _is_furniture(tag, markup["rest"], opened["article"] + opened["main"] > 0)
        if tag in INLINE and not furniture and not opened[tag]:
            continue
        end_block()
        if markup["end"]:
            close({tag})
        elif tag != "hr" and not markup["rest"].endswith("/"):
            if tag not in INLINE:
                close({"p"}, frozenset({"article", "section", "div", "td", "li", "table"}))
            close(ENDS_OPEN.get(tag, set()), frozenset({"ul", "ol", "dl", "table"}))
            parent = stack[-1][0]
            stack.append((len(found.tags), furniture))
            found.parents.append(parent)
            found.tags.append(tag)
            found.paths.append(path_of.setdefault((found.paths[parent], tag), len(path_of) + 1))
            opened[tag] += 1
            hidden += furniture
    if not hidden:
        text.append(page[at:size])
    end_block()
    return found


def _joining_element(page: Outline, chosen: list[int]) -> int:
    """The element that joins the elements `chosen`: the outermost article or main around them, else the closest."""
    below = [0] * len(page.tags)
    for element in chosen:
        below[element] += 1
    for element in range(len(below) - 1, 0, -1):
        below[page.parents[element]] += below[element]
    closest = max(element for element, count in enumerate(below) if count == len(chosen))
    joining = closest
    if all(element == closest for element in chosen):
        joining = page.parents[closest]
    element = closest
    while element:
        if page.tags[element] in ("article", "main"):
            joining = element
        element = page.parents[element]
    return joining


def main_text(page: str) -> str:
    """The main text of one page: its article's blocks, joined by an empty line."""
    found = outline(page)
    if not found.blocks:
        return ""
    _, path = np.unique([found.paths[element] for element, _ in found.blocks], return_inverse=True)
    nodes = np.bincount(path)

    def smoothed_ratio(amounts: list[int]) -> np.ndarray:
        ratio = (np.bincount(path, weights=amounts) / nodes)[path]
        around = np.convolve(np.pad(ratio, 1, "edge"), SMOOTHING, "valid")
        return np.bincount(path, weights=around) / nodes

    lengths = [len(text) for _, text in found.blocks]
    length = smoothed_ratio(lengths)
    punctuation = smoothed_ratio([len(_PUNCTUATION.findall(text)) for _, text in found.blocks])
    # Punctuation separates prose from long labels; all of a path's text counts, not one long block.
    score = length * (1 + punctuation) * np.log1p(np.bincount(path, weights=lengths))
    chosen = score >= CHOSEN_SHARE * score.max()
    joining = _joining_element(found, [element for (element, _), p in zip(found.blocks, path) if chosen[p]])
    inside, around = [False] * len(found.tags), {0}
    for element, parent in enumerate(found.parents):
        inside[element] = element == joining or inside[parent] and element > 0
    if found.tags[joining] not in ("article", "main"):
        element = joining
        while element:
            element = found.parents[element]
            around.add(element)
    else:
        around = set()
    return "\n\n".join(text for element, text in found.blocks
                       if inside[element] or found.tags[element] == "h1" and found.parents[element] in around)


def extracted(page: Column) -> Column:
    """The main text of each page in a column of whole HTML texts."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(page)
