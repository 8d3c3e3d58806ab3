"""Main text of web pages by scoring the tree of their elements.

Every paragraph passes points for its length and commas to the elements around
it, less with each level; an element's sum is discounted by the share of its
text that is links.  The best element holds the article.  Its neighbours are kept
whatever their length, unless they are mostly links, so an article split over several
elements stays whole; where an element says that it is the article, they must score well too.
Navigation, forms, adverts, comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.llm.text import read_table

#: Elements whose content is no text of the page.
LEFT_OUT = frozenset("script style noscript template head title button select textarea input iframe object svg canvas".split())
#: Elements that stand beside an article.
BESIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
#: Words that mark an element as something beside the article where they make up a name in its class, id or role ...
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navigation navbar breadcrumb breadcrumbs "
    "header masthead footer cookie cookies consent notice popup modal newsletter signup subscribe share sharing social related "
    "recommended comment comments discussion disqus replies respond complementary contentinfo search".split()
)
#: ... alone or with words that only tell where or how it stands.
PLAIN_WORDS = frozenset(
    "area bar block bottom box buttons container global group holder inner item items left links list main outer page panel "
    "posts primary right secondary section site stories thread top widget wrap wrapper".split()
)
#: Elements that run on within a line of text; all others start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same group.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Beside an element that says it is the article, a neighbour stays from this share of its score on.
NEIGHBOUR_SHARE = 0.2
#: Elsewhere a neighbour of the best element stays unless more than this share of its text is links.
LINK_SHARE = 0.5


#: Elements that hold paragraphs; they pass half of their points on, all others pass them whole.
CONTAINERS = frozenset(["", "body", "article", "main", "section", "div"])

_NAME_PARTS = re.compile(r"[a-z]+")


def _is_beside(names: str) -> bool:
    """Whether one of these names, taken as a whole, is that of something beside an article."""
    parts = [set(_NAME_PARTS.findall(name)) for name in names.lower().split()]
    return any(words & BESIDE_WORDS and words <= BESIDE_WORDS | PLAIN_WORDS for words in parts)


class _Element:
    __slots__ = ("chars", "dropped", "holds", "link_chars", "marked", "parent", "points", "tag")

    def __init__(self, tag: str, parent: _Element | None, marked: bool) -> None:
        self.tag, self.parent, self.marked = tag, parent, marked
        self.dropped, self.holds = False, set()
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


class _Page(HTMLParser):
    """Collects blocks of text, each with the element that holds it, and all elements, parents first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", None, False)]
        self.open = self.elements[:]
        self.open_tags: Counter[str] = Counter()
        self.silent = 0  # open elements whose content is no text
        self.blocks: list[tuple[_Element, str, int]] = []
        self.pieces: list[str] = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag in CLOSES or tag not in INLINE:
            self.leave(CLOSES.get(tag, ("p",)), ("table", "ul", "ol", "dl", "div", "article", "section", "blockquote"))
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        # The page and the article are not named for what they are beside.
        marked = tag in BESIDE_TAGS or tag not in ("html", "body", "article", "main") and bool(names) and _is_beside(names)
        self.open.append(_Element(tag, self.open[-1], marked))
        self.elements.append(self.open[-1])
        self.open_tags[tag] += 1
        self.silent += tag in LEFT_OUT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave((tag,), () if tag not in INLINE else ("p", "div", "li", "td"))

    def leave(self, tags: tuple[str, ...], stop_at: tuple[str, ...]) -> None:
        """Ends the innermost open element among ``tags``, and all within it."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                for e in self.open[at:]:
                    self.open_tags[e.tag] -= 1
                    self.silent -= e.tag in LEFT_OUT
                del self.open[at:]
                return
            if self.open[at].tag in stop_at:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if any(e.tag == "a" for e in self.open[-3:]):
                self.link_chars += len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        link_chars, self.link_chars = min(self.link_chars, len(text)), 0
        self.pieces = []
        if text:
            holder = self.open[-1]
            while holder.tag in INLINE:
                holder = holder.parent
            self.blocks.append((holder, text, link_chars))


def _drop_what_stands_beside(page: _Page) -> None:
    """Marks elements beside the article, and those within them, as dropped.

    An element that holds the article, or as a form most of the page's text, is only a wrapper whatever its name.
    """
    for holder, text, link_chars in page.blocks:
        holder.chars += len(text) - link_chars
    for e in reversed(page.elements[1:]):
        e.parent.chars += e.chars
        e.parent.holds |= e.holds | {e.tag} & {"article", "main", "h1"}
    most = page.elements[0].chars / 2
    for e in page.elements[1:]:
        wraps = e.holds & {"article", "main"} or "h1" in e.holds and e.tag not in BESIDE_TAGS or e.tag == "form" and e.chars > most
        e.dropped = e.parent.dropped or e.marked and not wraps
    for e in page.elements:
        e.chars = 0


def main_text(html: str | None) -> str:
    """Blocks of the page's article, joined by empty lines; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    _drop_what_stands_beside(page)
    blocks = [block for block in page.blocks if not block[0].dropped]
    if not blocks:
        return ""
    for holder, text, link_chars in blocks:
        holder.points += 1 + text.count(",") + len(text) / 100
        holder.chars += len(text)
        holder.link_chars += link_chars
    for e in reversed(page.elements[1:]):
        e.parent.points += e.points / 2 if e.tag in CONTAINERS else e.points
        e.parent.chars += e.chars
        e.parent.link_chars += e.link_chars
    elements = [e for e in page.elements if e.chars]
    paragraphs = {holder for holder, _, _ in blocks}
    best = max((e for e in elements if e not in paragraphs or e.tag not in ("p", "li", "h1", "h2", "h3")), key=_Element.score)
    at: _Element | None = best
    while at is not None:  # an element that says it is the article outdoes its parts
        if at.tag in ("article", "main"):
            best = at
        at = at.parent
    if best.tag in ("article", "main"):
        least = NEIGHBOUR_SHARE * best.score()
        kept = {e for e in elements if e is best or best.parent is not None and e.parent is best.parent and e.score() >= least}
        around = None
    else:
        while best.parent is not None and best.parent.chars == best.chars:  # nothing but a wrapper
            best = best.parent
        around = best.parent
        kept = {e for e in elements if e is best or around is not None and e.parent is around and e.link_chars <= LINK_SHARE * e.chars}
    for e in elements:  # parents come first
        if e.parent in kept:
            kept.add(e)
    return "\n\n".join(
        text for holder, text, link_chars in blocks if holder in kept or holder is around and link_chars <= LINK_SHARE * len(text)
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per row of ``pages``.

    A NULL or empty page, or one without an article, gives an empty text.
    Repeated rows are read each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
