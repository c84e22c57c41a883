"""Extracts the main text of web pages by the distribution of text over their lines.

Markup is stripped and every block element becomes a line. Text lengths are
summed over a sliding window of lines: the sum surges where the longest text
begins and dives where it ends. The article or main element around these lines
is the main text, with all its short and long blocks. Without one it is the
outermost element around them, or the whole page if text lies directly in the
body. Menus, forms, adverts and other parts that their element or its name
gives away are left out before.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from matchcast.llm.arrow_text import add_text_results

WINDOW_LINES = 3
#: A window surges above this share of the page's largest window and dives below it.
SURGE_SHARE = 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|head|select|object|canvas)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_HOLDERS = frozenset("article main section div td blockquote center".split())
#: Elements that are always a part of a longer text.
_PARTS = frozenset("section td blockquote".split())
_SKIPPED = frozenset("nav footer aside form menu button dialog".split())
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|complementary|cookies?|consent|disqus|footer|login|"
         r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|recommended|related|"
         r"search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)")
#: Whole names of parts beside the text: listed words, alone or with words that only say what kind of part it is.
_NAME = re.compile(rf"(?:(?:site|page|top|bottom|main)[-_])?{_WORD}(?:[-_](?:{_WORD}|area|articles|bar|block|box|buttons?|form|"
                   r"icons?|items?|links?|list|posts|slot|unit))*", re.I)
#: Elements whose id is mostly a link target named after their heading, and the ids that mark them all the same.
_TARGETS = _INLINE | frozenset("h1 h2 h3 h4 h5 h6 section".split())
_MARKING_IDS = frozenset("comments disqus footer newsletter related share sidebar".split())


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether a class, id or role names the element as a part beside the text."""
    for kind, *values in _ATTRIBUTE.findall(attributes):
        names = "".join(values).split()
        if kind.lower() == "id" and tag in _TARGETS:
            names = [name for name in names if tag == "section" and name.lower() in _MARKING_IDS]
        if any(_NAME.fullmatch(name) for name in names):
            return True
    return False


def _ends(tokens: list[re.Match], tags: list[str]) -> dict[int, int]:
    """The closing token of each opening one that has one."""
    opened, ends = {}, {}
    for i, tag in enumerate(tags):
        if tag and tokens[i]["close"]:
            if opened.get(tag):
                ends[opened[tag].pop()] = i
        elif tag and not tokens[i]["rest"].endswith("/"):
            opened.setdefault(tag, []).append(i)
    return ends


def _content(tokens: list[re.Match], tags: list[str], ends: dict[int, int]) -> list[int]:
    """Where the page's longest main and article elements open."""
    def length(i):
        return tokens[ends.get(i, -1)].start() - tokens[i].start()

    found = [[i for i, t in enumerate(tags) if t == tag and not tokens[i]["close"]] for tag in ("main", "article")]
    return [max(places, key=length) for places in found if places]


#: Tag and place of each element that holds a line, the outermost first.
Chain = tuple[tuple[str, int], ...]


def page_lines(page: str) -> list[tuple[str, Chain]]:
    """Text blocks in page order, each with the chain of elements that hold it."""
    lines, parts, chain, holders, at, skipped = [], [], (), [], 0, -1
    tokens = list(_TOKEN.finditer(page))
    tags = [(token["tag"] or "").lower() for token in tokens]
    ends = _ends(tokens, tags)
    content = _content(tokens, tags, ends)

    def end_line():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, chain))
        parts.clear()

    for serial, (token, tag) in enumerate(zip(tokens, tags)):
        if serial > skipped and token.start() > at:
            parts.append(page[at:token.start()])
        at = token.end()
        if not tag or serial <= skipped:
            continue
        closes, rest = bool(token["close"]), token["rest"]
        marked = not closes and rest and tag not in ("html", "body", "article", "main") and _is_marked(tag, rest)
        if tag in _INLINE and not marked:
            continue
        end_line()
        if closes:
            if tag in _HOLDERS and any(name == tag for name, _ in holders):
                while holders.pop()[0] != tag:
                    pass
                chain = tuple(holders)
            continue
        in_article = any(name in ("article", "main") for name, _ in holders)
        if marked or tag in _SKIPPED or tag == "header" and not in_article:
            end = ends.get(serial, -1)
            if end > serial and not any(serial < i < end for i in content):
                skipped = end
                continue
        if tag in _HOLDERS:
            holders.append((tag, serial))
            chain = tuple(holders)
    parts.append(page[at:])
    end_line()
    return lines


def main_lines(lines: list[tuple[str, Chain]]) -> list[str]:
    """All lines of the element that holds the text between surge and dive around the largest window."""
    if not lines:
        return []
    sizes = np.array([len(text) for text, _ in lines])
    sums = np.convolve(sizes, np.ones(WINDOW_LINES, int))[WINDOW_LINES - 1:]
    peak = int(sums.argmax())
    low = np.flatnonzero(sums < SURGE_SHARE * sums[peak])
    surge = int(low[low < peak].max()) + 1 if (low < peak).any() else 0
    dive = int(low[low > peak].min()) if (low > peak).any() else len(lines)
    while sizes[surge] < SURGE_SHARE * sizes[surge:dive].max():
        surge += 1
    chains = [chain for _, chain in lines[surge:dive]]
    shared = chains[0]
    for chain in chains[1:]:
        shared = shared[:next((i for i, (a, b) in enumerate(zip(shared, chain)) if a != b), min(len(shared), len(chain)))]
    depth = next((i + 1 for i, (tag, _) in enumerate(shared) if tag in ("article", "main")), 0)
    if not depth and shared and shared[0][0] not in _PARTS and all(chain for _, chain in lines):
        depth = 1
    return [text for text, chain in lines if chain[:depth] == shared[:depth]]


def main_text(page: str) -> str:
    return "\n".join(main_lines(page_lines(page)))


def add_main_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``text``, the main text of the column ``html``; null, empty and textless pages have an empty one."""
    def compute(found):
        return [pa.array([main_text(page) for page in found.to_pylist()], pa.string())]

    return add_text_results(pages, compute, StructType([StructField("text", StringType())]), keep, "html")
