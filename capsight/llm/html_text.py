"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block element.  Lines of menus, adverts,
forms and the like count as empty.  Text lengths are summed over a sliding
window of lines; the text surges where a sum rises from zero and dives where it
falls back, and the stretch with most text is the article.  Rejected lines between
blocks of one container don't end a stretch.  On pages with article elements, lines
outside them count as empty, and all such elements are one container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable, Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from capsight.llm.storage import schema_with

WINDOW = 3

# Elements that start a line of their own.
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead title tr ul".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never part of an article.
ASIDE = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script search select style svg template textarea title".split())
# Elements whose paragraphs belong together.
CONTAINERS = frozenset("article body div main section td".split())
# Names in a class, id or role that mark such text, alone or joined with each other.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_WORDS = re.compile(r"[a-z]+")


class _Open(NamedTuple):
    """An open element: whether its text is no article's, for its own sake or only by a wrapper's name, and where it lies."""

    tag: str = ""
    aside: bool = False
    named: bool = False
    main: bool = False
    place: Hashable = 0
    own: Hashable = 0


class _Line(NamedTuple):
    """A line of a page; ``named`` lines lie in a wrapper whose name speaks against them."""

    text: str
    kept: bool
    main: bool
    named: bool
    place: Hashable


def _marked(attrs: list[tuple[str, str | None]]) -> bool:
    names = (_WORDS.findall(name) for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split())
    return any(words and MARKS.issuperset(words) for words in names)


class _Lines(HTMLParser):
    """Lines of a page in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[_Open] = []
        self.tags: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0
        self.places = 0

    def _break(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            at = self.open[-1] if self.open else _Open()
            # A line that is a link as a whole, outside an article, is a menu entry.
            kept = not at.aside and (at.main or (not at.named and self.linked < 0.8 * len(line)))
            self.lines.append(_Line(line, kept, at.main, at.named, at.own))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._break()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "dd", "dt", "tr", "td", "th", "option") and self.open and self.open[-1].tag == tag:
            self.open.pop()
            self.tags[tag] -= 1
        above = self.open[-1] if self.open else _Open()
        hidden = any(key == "hidden" or (key == "aria-hidden" and value == "true") for key, value in attrs)
        marked = tag not in ("html", "body") and _marked(attrs)
        aside = above.aside or tag in ASIDE or hidden or (tag == "header" and not above.main)
        starts = not aside and not marked and (tag in ("article", "main") or ("role", "main") in attrs)
        place, own = above.place, above.own if tag not in BLOCKS else above.place
        if tag in CONTAINERS:
            self.places += 1
            # Text right in a container is a paragraph among others of the same class.
            place, own = self.places, (above.place, tag, dict(attrs).get("class"))
        self.tags[tag] += 1
        self.open.append(_Open(tag, aside, above.named or marked, starts or (above.main and not marked), place, own))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._break()
        while self.tags[tag]:
            closed = self.open.pop().tag
            self.tags[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag in ("script", "style"):
            return
        self.text.append(data)
        if any(at.tag == "a" for at in self.open[-3:]):
            self.linked += len(data.strip())

    def finished(self) -> list[_Line]:
        self.close()
        self._break()
        return self.lines


def _candidates(lines: list[_Line]) -> list[bool]:
    """Whether each line may belong to the article: those of article elements where a page has them, else all kept ones."""
    inside = [line.kept and line.main for line in lines]
    clear = [a and not line.named for a, line in zip(inside, lines)]
    if any(clear):
        return clear
    others = [line.kept and not line.main for line in lines]
    # Articles in a marked wrapper can be readers' comments below a text without an article element.
    size, other_size = (sum(len(line.text) for line, a in zip(lines, some) if a) for some in (inside, others))
    return inside if any(inside) and size >= other_size else others


def text_blocks(lengths: list[int]) -> list[tuple[int, int]]:
    """Stretches of lines (start, end): each from a surge to the next dive.

    The text surges where the sum of WINDOW lines from a line on rises from zero,
    and dives where it falls back to zero.
    """
    before = list(accumulate(lengths, initial=0))
    sums = [0, *(before[min(i + WINDOW, len(lengths))] - before[i] for i in range(len(lengths))), 0]
    surges = [i for i in range(len(lengths)) if sums[i + 1] and not sums[i]]
    dives = [i + 1 for i in range(len(lengths)) if sums[i + 1] and not sums[i + 2]]
    return list(zip(surges, dives))


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, one line each; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    lines = parser.finished()
    chosen = _candidates(lines)
    places = ["article" if line.main else line.place for line in lines]
    last = {place: i for i, (place, a) in enumerate(zip(places, chosen)) if a}
    stretch, reach = [], -1
    for i, (line, place, a) in enumerate(zip(lines, places, chosen)):
        if a:
            reach = max(reach, last[place])
            stretch.append(line.text)
        elif i > reach:
            stretch.append("")
    lengths = [len(text) for text in stretch]
    start, end = max(text_blocks(lengths), key=lambda block: sum(lengths[slice(*block)]), default=(0, 0))
    return "\n".join(text for text in stretch[start:end] if text)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py() or "") for html in batch["html"]], pa.string())
        yield pa.record_batch([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column of markup replaced by ``text``, the main text of the page.

    Null or empty markup, and pages without an article, give an empty text; broken
    markup is read as far as it makes sense.  Whole pages are read, however long.
    A column of ``pages`` already named text is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    return pages.select(*kept, pages[html].alias("html")).mapInArrow(_extract, schema_with(pages.select(*kept), "text string"))
