"""The main text of web pages: parser events, text-to-tag ratios, smoothing and clustering.

A page is read as a stream of parser events and cut into lines, one for each block of text.  Lines
below elements that never hold the article (menus, forms, scripts, adverts, reader comments ...) are
marked as such by tag or role.  Every line has a ratio of text to tags; the ratios are smoothed with a
Gaussian and those above a threshold form the content cluster.  A class or id that names such an element
marks it too, and so does a form, unless the cluster shows that it holds the article or a part of it.
Inline elements never end a line, whatever their names.  The region is the
smallest element that holds the whole cluster, and all its lines that aren't marked are returned, short
ones too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that start and end a line.
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of the article; a header only is if it stands outside one.
APART = frozenset("""aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template
textarea title video""".split())
REGIONS = frozenset("article body div main section table td".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words of a class or id that say the same of any other element.
LABELS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies respond
responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Those of elements with running text of their own, which ratios can't tell from an article.
PROSE = frozenset("""comment comments consent cookie cookies disqus gdpr newsletter popup replies respond responses signup
subscribe""".split())
#: Words that stand beside those in the name of such an element; inside an article, others make the name a topic (comments-on-method).
STRUCTURE = frozenset("""area block body box container content count entry first group holder inner item last list main meta odd outer page
panel post reader section text thread title top user view widget wrap wrapper""".split())
#: Their class or id often repeats their own words.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile("[a-z]+")

#: Width of the Gaussian in lines, and the threshold in standard deviations of the smoothed ratios.
SIGMA = 1.5
THRESHOLD = 0.5
#: Share of text above which an element counts as holding it.
MOST = 0.5
#: Share of the cluster's text in an element whose label must then mean what is around the article, not the article.
WRAPS = 0.8


class _Lines(HTMLParser):
    """Collects lines as (text, tags, element, apart); elements are numbered and know their parent, name and label words."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[int, str, frozenset[str]]] = [(0, "page", frozenset())]
        self.open: list[tuple[str, int, bool]] = [("page", 0, False)]
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parts: list[str] = []
        self.owners: list[int] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            element, apart = next((element, apart) for tag, element, apart in reversed(self.open) if tag in BLOCKS or tag == "page")
            if element not in self.owners:  # all of it is in inline elements with a label
                element = self.owners[0]
            self.lines.append((text, self.tags, element, apart))
            self.tags = 0
        self.parts.clear()
        self.owners.clear()

    def _is_apart(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in APART or tag == "header" and not any(name in ("article", "main") for name, *_ in self.open):
            return True
        return tag in BLOCKS and self._plain(tag) and (dict(attrs).get("role") or "").lower() in ROLES

    def _plain(self, tag: str) -> bool:
        """Whether its attributes can mark the element; those of the page and of the outermost article can't."""
        return tag not in ("html", "body", "article", "main") or any(name == "article" for name, *_ in self.open)

    def _labels(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        if tag in HEADINGS or not self._plain(tag):
            return frozenset()
        inside = any(name in ("article", "main") for name, *_ in self.open)
        labels = {"form"} if tag == "form" else set()
        for name in " ".join((v or "").lower() for k, v in attrs if k in ("class", "id")).split():
            words = _WORDS.findall(name)
            topic = inside and any(len(w) > 3 and w not in LABELS and w not in STRUCTURE for w in words)
            labels.update(w for w in words if w in LABELS and not (topic and w in PROSE))
        return frozenset(labels)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        apart = self._is_apart(tag, attrs)
        labels = self._labels(tag, attrs)
        if apart or labels or tag in REGIONS:
            self.elements.append((self.open[-1][1], tag, labels))
            self.open.append((tag, len(self.elements) - 1, apart or self.open[-1][2]))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if tag in BLOCKS or any(name in BLOCKS for name, *_ in self.open[depth:] if depth):
            self.end_line()
        if depth:
            del self.open[depth:]

    def handle_data(self, data: str) -> None:
        tag, element, _ = self.open[-1]
        if tag not in APART or tag in BLOCKS:  # a script or button inside a sentence leaves no trace
            self.parts.append(data)
            if data.strip():
                self.owners.append(element)


def _cluster(parser: _Lines) -> np.ndarray:
    """Which lines have high ratios, their own and the smoothed ones."""
    ratios = np.array([0 if apart else len(text) / (tags + 1) for text, tags, _, apart in parser.lines])
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), "valid")
    least = THRESHOLD * smooth.std()
    cluster = (smooth >= least) & (ratios >= least) & (ratios > 0)
    return cluster if cluster.any() else ratios > 0


def _held(parser: _Lines, lines: np.ndarray) -> np.ndarray:
    """How much text of these lines each element holds."""
    held = np.zeros(len(parser.elements))
    for i in np.flatnonzero(lines):
        held[parser.lines[i][2]] += len(parser.lines[i][0])
    for i in range(len(held) - 1, 0, -1):  # children have higher numbers than their parents
        held[parser.elements[i][0]] += held[i]
    return held


def _marked(parser: _Lines, overruled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements at or below a label that holds, and those in articles beside the main ones.

    The main ones are those with the fewest labels around them; they start afresh.
    """
    above, prose = np.zeros(len(parser.elements), int), np.zeros(len(parser.elements), bool)
    for i, (parent, _, labels) in enumerate(parser.elements):
        above[i] = above[parent] + (bool(labels) and not overruled[i])
        prose[i] = prose[parent] or not overruled[i] and not PROSE.isdisjoint(labels)
    articles = [i for i, (_, tag, _) in enumerate(parser.elements) if tag in ("article", "main") and not prose[i]]
    fewest = min((above[i] for i in articles), default=0)
    afresh = {i for i in articles if above[i] == fewest}
    marked, beside = np.zeros((2, len(parser.elements)), bool)
    others = set(articles) - afresh
    for i, (parent, _, labels) in enumerate(parser.elements):
        marked[i] = i not in afresh and (marked[parent] or bool(labels) and not overruled[i])
        beside[i] = i not in afresh and (beside[parent] or i in others)
    return marked, beside


def _region(parser: _Lines, cluster: np.ndarray) -> int:
    """The smallest element that holds the whole cluster; where most of it is in articles, all that is in them."""
    inside = np.zeros(len(parser.elements), bool)
    for i, (parent, tag, _) in enumerate(parser.elements):
        inside[i] = inside[parent] or tag in ("article", "main")
    sizes, at = (np.array([x(line) for line in parser.lines]) for x in (lambda line: len(line[0]), lambda line: line[2]))
    within = cluster & inside[at]
    if sizes[within].sum() > MOST * sizes[cluster].sum():
        cluster = within
    held = _held(parser, cluster)
    region = up = int(np.flatnonzero(held == held[0])[-1])
    while up:  # the article around it, if it is in one
        if parser.elements[up][1] in ("article", "main"):
            region = up
            if parser.elements[up][1] == "article":
                break
        up = parser.elements[up][0]
    return region


def _below(parser: _Lines, region: int) -> np.ndarray:
    inside = np.zeros(len(parser.elements), bool)
    for i, (parent, *_) in enumerate(parser.elements):
        inside[i] = i == region or i > 0 and inside[parent]
    return inside


def _article(parser: _Lines) -> np.ndarray:
    """Which lines are the article's."""
    at, apart = np.array([line[2] for line in parser.lines]), np.array([line[3] for line in parser.lines])
    cluster = _cluster(parser)
    prose = np.array([not PROSE.isdisjoint(labels) for *_, labels in parser.elements])
    below = prose.copy()
    for i, (parent, *_) in enumerate(parser.elements):
        below[i] |= below[parent]
    if (cluster & ~below[at]).any():
        cluster &= ~below[at]
    else:  # the article itself is below such a label
        prose[:] = False
    held = _held(parser, cluster & ~_marked(parser, np.zeros(len(prose), bool))[1][at])
    overruled = ~prose & (held > WRAPS * held[0])
    free = ~_marked(parser, overruled)[0][at]
    region = _below(parser, _region(parser, cluster & free if (cluster & free).any() else cluster))
    # parts of the article whose label only sounds like something else
    form = np.array(["form" in labels for *_, labels in parser.elements])
    overruled |= ~prose & ~form & region & (held > MOST * _held(parser, ~apart))
    return region[at] & ~apart & ~_marked(parser, overruled)[0][at]


def main_text(html: str | None) -> str:
    """The text of the page's article: lines in page order, joined by a space; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    rest = parser.rawdata
    if re.match(r"<[/!?a-zA-Z]", rest):  # the page ends inside a tag
        parser.rawdata = ""
    parser.close()
    parser.end_line()
    if all(apart for *_, apart in parser.lines):
        return ""
    return " ".join(line[0] for line, kept in zip(parser.lines, _article(parser), strict=True) if kept)


def with_main_text(df: DataFrame, html: str, name: str = "text") -> DataFrame:
    """``df`` with the main text of the pages in ``html``; empty for a null, empty or textless page.

    Pages are read one at a time and whole, so a very long one takes memory for itself only; repeated rows get the
    same text, and an empty table gives an empty one.  A column already named ``name`` is replaced.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return df.withColumn(name, F.arrow_udf(extract, "string")(F.col(html)))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages, "html").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
