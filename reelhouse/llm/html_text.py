"""The main text of web pages, found by a vote among the pages of a host.

Every page scores its containers by the running text they hold, less the text of links, and names
the best one, with the article around it, by its path of tags and classes with numbers left out.  Pages of one host share a
template, so each host elects the path with the highest total score, and every page's text is
then taken from the elected container.  A page that lacks it uses its own best container.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.joins import small_or_shuffled

#: A comment, a declaration, an element whose content is no text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>", re.S | re.I)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
#: Elements that a new element of the same kind ends when their own end tag is missing.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Page furniture, by element and by words in class, id or role.
SIDE_TAGS = frozenset("nav footer aside form button menu dialog".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted related share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Classes that begin with these are never around an article, however long their text is.
FOREIGN = re.compile(r"(?:^|\s)(?:comments?|disqus|consent|cookies?|gdpr|disclaimer|notice|newsletter)(?![a-z])")
RUNNING = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6".split())


class Page:
    """A page's text blocks, each with the containers around it."""

    def __init__(self, source: str) -> None:
        self.labels: list[str] = ["html"]  # of the containers, in page order: tag and generalised classes
        self.parents: list[int] = [0]
        self.blocks: list[tuple[int, str, int, str, int]] = []  # container, text, characters inside links, tag, furniture
        self.sides: list[tuple[int, bool]] = [(0, False)]  # furniture: the one around it, whether it may be around an article; 0 is none
        self.within: list[int] = [0]  # furniture around each container
        self._read(source)
        around = self._around_article()
        side = [False]
        for i, (outer, _) in enumerate(self.sides[1:], 1):
            side.append(side[outer] or i not in around)
        self.blocks = [b for b in self.blocks if not side[b[4]]]

    def _read(self, source: str) -> None:
        open_: list[tuple[str, int, int]] = [("html", 0, 0)]  # tag, container, furniture
        nested: Counter[str] = Counter()  # open elements by tag
        parts: list[str] = []
        linked, in_link, at = 0, 0, 0

        def close_block() -> None:
            nonlocal linked
            if parts:
                text = " ".join(entities.unescape("".join(parts)).split())
                if text:
                    self.blocks.append((open_[-1][1], text, min(linked, len(text)), open_[-1][0], open_[-1][2]))
                parts.clear()
            linked = 0

        def text(upto: int) -> None:
            nonlocal linked
            if upto > at:
                parts.append(source[at:upto])
                linked += (upto - at) * bool(in_link)

        for m in MARKUP.finditer(source):
            text(m.start())
            at, tag = m.end(), (m[3] or "").lower()
            if not tag:
                continue
            if tag == "a":
                in_link = 0 if m[2] else 1
            if tag not in INLINE:
                close_block()
            if m[2]:
                while nested[tag]:
                    ended = open_.pop()[0]
                    nested[ended] -= 1
                    if ended == tag:
                        break
            elif tag not in VOID and not m[0].endswith("/>") and tag not in INLINE:
                if tag in SELF_ENDING and open_[-1][0] == tag:
                    open_.pop()
                    nested[tag] -= 1
                _, inside, side = open_[-1]
                names = " ".join(v for x in NAMED.findall(m[4]) for v in x[1:] if v).lower() if m[4] else ""
                never = tag in SIDE_TAGS and tag != "form" or tag == "header" and not nested["article"] + nested["main"]
                if never or tag == "form" or tag not in ("html", "body", "article", "main") and not SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names)):
                    self.sides.append((side, not never and not FOREIGN.search(names)))
                    side = len(self.sides) - 1
                if tag in CONTAINERS:
                    self.labels.append(".".join([tag, *sorted(set(re.sub(r"\d+", "#", names).split()))]))
                    self.parents.append(inside)
                    self.within.append(side)
                    inside = len(self.labels) - 1
                open_.append((tag, inside, side))
                nested[tag] += 1
        text(len(source))
        close_block()

    def _tag(self, container: int) -> str:
        return self.labels[container].partition(".")[0]

    def _path(self, container: int) -> str:
        """The labels from the page's root to the container."""
        labels = [self.labels[container]]
        while container:
            container = self.parents[container]
            labels.append(self.labels[container])
        return " ".join(reversed(labels))

    def _at(self, path: str | None) -> list[bool]:
        """Which containers have the path; none if it is null."""
        labels = path.split(" ") if path else []
        depth = [int(labels[:1] == self.labels[:1])]  # labels of the path that lead to each container; 0: another way
        for label, parent in zip(self.labels[1:], self.parents[1:]):
            at = depth[parent]
            depth.append(at + 1 if 0 < at < len(labels) and labels[at] == label else 0)
        return [0 < at == len(labels) for at in depth]

    def _around_article(self) -> set[int]:
        """Elements that are named like furniture, or are forms, but wrap the page's article.

        They hold the longest article or main element or, on pages without one, the headline and
        most of the running text.
        """
        may = [True]
        for outer, wraps in self.sides[1:]:
            may.append(may[outer] and wraps)
        if not any(may[1:]):
            return set()
        article = [0]  # the closest one around each container
        for i, parent in enumerate(self.parents[1:], 1):
            article.append(i if self._tag(i) in ("article", "main") else article[parent])
        lengths, held, headline = [0] * len(self.labels), [0] * len(self.sides), [0] * len(self.sides)
        for inside, text, linked, tag, side in self.blocks:
            if may[side]:
                lengths[article[inside]] += len(text) - linked
                held[side] += len(text) - linked
                headline[side] += tag == "h1"
        lengths[0] = 0
        if any(lengths):
            side, around = self.within[lengths.index(max(lengths))], set()
            while side:
                around.add(side)
                side = self.sides[side][0]
            return around
        for i in range(len(self.sides) - 1, 0, -1):
            held[self.sides[i][0]] += held[i]
            headline[self.sides[i][0]] += headline[i]
        return {i for i in range(1, len(self.sides)) if may[i] and 2 * held[i] > held[0] and (headline[i] or not headline[0])}

    def _whole(self, container: int) -> int:
        """The article or main element around a container, or else the widest one that adds only running text and headings."""
        outer = container
        while outer and self._tag(outer) not in ("article", "main"):
            outer = self.parents[outer]
        if outer:
            return outer
        other = [0] * len(self.labels)  # blocks of other kinds
        for inside, text, linked, tag, _ in self.blocks:
            other[inside] += tag not in RUNNING or 2 * linked > len(text)
        for i in range(len(other) - 1, 0, -1):
            other[self.parents[i]] += other[i]
        while self._tag(outer := self.parents[container]) not in ("html", "body") and other[outer] == other[container]:
            container = outer
        return container

    def best(self) -> tuple[str, float]:
        """The path of the article around the container with the most running text, and that container's score.

        Text counts in full for its own container and by half for the one around it.
        """
        scores = [0.0] * len(self.labels)
        for inside, text, linked, *_ in self.blocks:
            worth = (len(text) - linked) * (1 - linked / len(text))
            scores[inside] += worth
            scores[self.parents[inside]] += worth / 2 * (inside > 0)
        top = max(range(len(scores)), key=lambda i: (scores[i], -i))
        return self._path(self._whole(top)), scores[top]

    def text(self, path: str | None) -> str:
        """The text inside all containers with the path, or else inside the page's own best one."""
        inside = self._at(path)
        if not any(inside):
            inside = self._at(self.best()[0])
        for i, parent in enumerate(self.parents):
            inside[i] = inside[i] or inside[parent]
        return " ".join(text for i, text, *_ in self.blocks if inside[i])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host, path, score``, added up per batch."""
    for batch in batches:
        found: dict[tuple[str, str], float] = {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            path, score = Page(source.as_py()).best()
            found[host, path] = found.get((host, path), 0.0) + score
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                                          pa.array(list(found.values()), pa.float64())], ["host", "path", "score"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(source.as_py()).text(path) for source, path in zip(batch.column(2), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` has no markup, menus, headers, footers, sidebars, notices, adverts, forms or reader
    comments; blocks follow in page order with one space between words and blocks.  Null, empty
    and textless pages give an empty text.  Pages without a host in their url vote together.
    Repeated rows are extracted each; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, score double")
    elected = (votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
               .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")))
    return (rows.join(small_or_shuffled(elected), "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_texts, "page_id long, url string, text string"))
