"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped, leaving one line per block of the page. The text lengths
of :data:`WIDTH` neighbouring lines are summed; where the sums surge, a body of
text starts, and where they dive, it ends. Lines that are mostly links have no
length. The body with the most text is the core of the article. Short lines at either
end (a title, a closing sentence) lie outside the surge, so the core is widened line
by line until the sums dive to nothing, but not beyond the <article> or <main> that has
most of it or, without one, the innermost element around all of it.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments are told by their elements, or by a class, id or role
that names one (user-comments or ad-slot, but not no-sidebar or search-results). Names do not
count for headings, nor for paragraphs and inline elements of an article, and
blocks left out by name are taken when the page has no other text. NULL pages and
pages without text give ''.

Elements without an end tag end where HTML says so, and each tag takes the same time
however many are open.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_rows
from tessera.sources.tables import read_table

WIDTH = 3
SURGE = 80              # characters in WIDTH lines; less if the whole page has less

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
HOLDERS = frozenset("article main section div td body".split())
LEFT_OUT = frozenset("""head title script style noscript template nav footer aside form button select textarea
    iframe object svg canvas dialog menu""".split())
LEFT_OUT_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer form gdpr menu modal nav navbar
    navigation newsletter notice popup promo promoted related respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
# Words that say where such a block is or what it is made of, after its name: comment-list, ad-slot.
PLACES = frozenset("""area bar block body bottom box button buttons container content group holder inner item items
    left link links list panel region right section slot top unit wrap wrapper""".split())
# Words that tell of a block elsewhere: has-sidebar.
STATES = frozenset("has have hide hides is no not show shows with without".split())

# Which open elements an opening tag ends, and the elements inside which it looks for them.
CELLS, ROWS = "td th".split(), "td th tr".split()
ENDS = {"li": (["li"], ["ul", "ol", "menu"]), "dt": (["dt", "dd"], ["dl"]), "dd": (["dt", "dd"], ["dl"]),
        "td": (CELLS, ["table"]), "th": (CELLS, ["table"]), "tr": (ROWS, ["table"]),
        **{k: ([*ROWS, "thead", "tbody", "tfoot", "caption"], ["table"]) for k in ("thead", "tbody", "tfoot")},
        "option": (["option"], ["select"]), "optgroup": (["option", "optgroup"], ["select"])}
IN_PARAGRAPH = frozenset(["option", "optgroup", "noscript", "script", "style", "template", "button", "select"])

KEPT, NAMED, OUT = range(3)     # text, left out by its name, left out by its element


def is_furniture(name: str) -> bool:
    """Does a class, id or role name a block that is no part of an article?"""
    words = re.findall(r"[a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
    while len(words) > 1 and (words[-1] in PLACES or words[-1].isdigit()):
        words.pop()
    return bool(words) and words[-1] in LEFT_OUT_WORDS and STATES.isdisjoint(words)


class Open(NamedTuple):
    """An open element."""

    tag: str
    out: int                    # KEPT or how it is left out
    block_out: int              # the same for the innermost block around it
    holder: int                 # number of the innermost holder around it, -1 for none
    linked: bool


class Lines(HTMLParser):
    """Collects the lines of a page: (text, characters in links, holder, left out by name)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.open = [Open("", KEPT, KEPT, -1, False)]
        self.places: dict[str, list[int]] = {}                  # where in open each tag is; "": all blocks
        self.text: list[str] = []
        self.holders: list[tuple[str, int]] = []                # tag and surrounding holder
        self.linked = 0

    def end_line(self):
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.linked, self.open[-1].holder, self.open[-1].block_out == NAMED))
        self.text, self.linked = [], 0

    def last(self, *tags: str) -> int:
        """The place of the innermost open element of ``tags``, 0 for none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def end_from(self, place: int):
        while len(self.open) > place:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag not in INLINE:
                self.places[""].pop()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            if tag not in IN_PARAGRAPH and self.last("p") and self.last("p") == self.last(""):
                self.end_from(self.last("p"))
            ended, inside = ENDS.get(tag, ([], []))
            while self.last(*ended) > self.last(*inside):
                self.end_from(self.last(*ended))
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, out, block_out, holder, linked = self.open[-1]
        inside = bool(self.places.get("article"))
        if tag in ("article", "main") and out and not inside:
            out = KEPT      # whatever came before was not closed
        if tag in LEFT_OUT or tag == "header" and not inside:
            out = OUT
        elif not out and tag not in ("html", "body", "article", "main") and tag not in HEADINGS \
                and not (inside and (tag == "p" or tag in INLINE)) \
                and any(is_furniture(n) for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()):
            out = OUT if tag in INLINE else NAMED
        if tag in HOLDERS:
            self.holders.append((tag, holder))
            holder = len(self.holders) - 1
        self.places.setdefault(tag, []).append(len(self.open))
        if tag not in INLINE:
            block_out = out
            self.places.setdefault("", []).append(len(self.open))
        self.open.append(Open(tag, out, block_out, holder, linked or tag == "a"))

    def handle_endtag(self, tag):
        place = self.last(tag)
        if tag in INLINE:       # closes nothing beyond its block
            if place > self.last(""):
                self.end_from(place)
            return
        self.end_line()
        if place > self.last(*ENDS.get(tag, ([], []))[1]):
            self.end_from(place)

    def handle_data(self, data):
        if self.open[-1].out != OUT:
            self.text.append(data)
            if self.open[-1].linked:
                self.linked += len(data.strip())


def around(holders: list[tuple[str, int]], found: list[int], weights: list[int]) -> int:
    """The holder of an article, given the holders of its lines and their text lengths; -1 for the whole page.

    That is the outermost article (or else main) with most of the text, or the innermost holder around
    all of it.
    """
    weight, lines = [0] * len(holders), [0] * len(holders)
    for holder, own in zip(found, weights):
        if holder >= 0:
            weight[holder] += own
            lines[holder] += 1
    for holder in range(len(holders) - 1, -1, -1):      # inner holders have higher numbers
        outer = holders[holder][1]
        if outer >= 0:
            weight[outer] += weight[holder]
            lines[outer] += lines[holder]
    most = [(tag, i) for i, (tag, _) in enumerate(holders) if tag in ("article", "main") and 2 * weight[i] > sum(weights)]
    return min(most)[1] if most else max((i for i, n in enumerate(lines) if n == len(found)), default=-1)


def main_text(html: str | None) -> str:
    """The article of a page, one line per block."""
    page = Lines()
    page.feed(re.sub(r"<[A-Za-z/!?][^<>]*\Z", "", html or ""))      # a tag that is cut off is no text
    page.close()
    page.end_line()
    lines = [line for line in page.lines if not line[3]] or page.lines
    lengths = [0 if 2 * linked > len(text) else len(text) for text, linked, *_ in lines]
    if not any(lengths):
        return ""
    sums = [sum(lengths[i:i + WIDTH]) for i in range(len(lengths))]
    surge, bodies, start = min(SURGE, max(sums)), [], None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= surge:
            start = i                                   # the text surges
        elif start is not None and (total == 0 or i < len(lines) and lengths[i] == 0 and total < surge):
            bodies.append((sum(lengths[start:i]), -start, i))
            start = None                                # and dives
    _, start, end = max(bodies)
    start = -start
    holder = around(page.holders, [line[2] for line in lines[start:end]], lengths[start:end])
    inside = [holder < 0] * (len(page.holders) + 1)     # the last one is for lines without a holder
    for i, (_, outer) in enumerate(page.holders):
        inside[i] = i == holder or inside[outer]
    while start and inside[lines[start - 1][2]] and any(lengths[max(0, start - WIDTH):start]):
        start -= 1
    while end < len(lines) and inside[lines[end][2]] and any(lengths[end:end + WIDTH]):
        end += 1
    return "\n".join(line[0] for line in lines[start:end] if inside[line[2]])


def extract(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """(id, url, text) of each row of ``pages`` (id, url, html)."""

    def start():
        def each(key, url, html):
            yield key, url, main_text(html)
        return each

    kind = pages.schema[id_col].dataType.simpleString()
    return map_rows(pages.select(id_col, "url", "html"), f"{id_col} {kind}, url string, text string", start)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
