"""Main text of web pages by consensus among the pages of a host.

Each page scores its containers: running text counts for one, link text against
it, and navigation, adverts and the like not at all.  It starts at the innermost
container with most of the score and goes up as long as that adds to it, so
headings and introductions beside the text come in and lists of links stay out.
Containers are named by a generalised path of tags and class names without
digits, so pages built from one template vote for the same path.  Spark counts
the votes per host, and every page is read again with the path that won.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import map_batches, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"
    r"|<[!?][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
_ATTRIBUTES = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags that end a block of text but don't contain others.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 hr pre dt dd li td th tr figcaption caption summary input link meta source".split())
ASIDE_TAGS = frozenset("nav footer aside form menu button dialog head".split())
#: Words in class names, ids and roles that mark what isn't part of an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer cookie cookies consent notice popup modal newsletter subscribe share sharing social related comment comments replies "
    "respond login signup search pagination widget".split()
)
#: Words that may stand beside them in such a name, as in ``site-footer``; with any other word it means something else.
PLAIN_WORDS = frozenset(
    "site page main top bottom left right upper lower primary secondary global area bar block box buttons button links link list item items "
    "section wrapper wrap container inner outer group panel slot unit posts post articles stories form media icons body text content thread reader user".split()
)
#: Tags whose elements may wrap a whole page.
MAY_WRAP = frozenset(["form"])


def _names_aside(labels: str) -> bool:
    """Whether a whole class name, id or role says that the element isn't part of an article."""
    for label in labels.split():
        words = set(re.findall(r"[a-z]+", label))
        if not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLAIN_WORDS:
            return True
    return False


def _unseen(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")


def text_blocks(page: str) -> list[tuple[str, str, int]]:
    """Blocks of running text in page order: container's path, text, and characters in links.  Boilerplate is left out.

    An element that only its name marks as boilerplate counts as part of the page if
    the page's main heading or main part stands in it.
    """
    stack: list[tuple[str, str, tuple]] = []  # tag, path, and the marked elements around
    parts: list[str] = []
    blocks: list[tuple[str, str, int, tuple]] = []
    wraps: set[int] = set()
    links = in_link = 0

    def block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1] if stack else "", text, min(links, len(text)), stack[-1][2] if stack else ()))
        parts.clear()
        links = 0

    for at, m in enumerate(_TOKEN.finditer(page)):
        tag = (m[3] or "").lower()
        if not tag:
            if not m[1] and not m[0].startswith(("<!", "<?")):
                parts.append(m[0])
                links += len(m[0]) * in_link
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = int(not m[2])
        elif tag not in INLINE:
            block()
            if tag in ("h1", "main") and stack:
                wraps.update(mark for mark, may_wrap in stack[-1][2] if may_wrap)
            if tag in BREAKS:
                continue
            in_link = 0
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            else:
                given = {name.lower(): (a or b or c).lower() for name, a, b, c in _ATTRIBUTES.findall(m[4])}
                labels = " ".join(given.get(name, "") for name in ("class", "id", "role"))
                _, path, marks = stack[-1] if stack else ("", "", ())
                of_page = tag == "header" and not any(t in ("article", "main") for t, _, _ in stack)
                if tag not in ("html", "body"):
                    if _unseen(given) or of_page or tag in ASIDE_TAGS - MAY_WRAP:
                        marks = (*marks, (at, False))
                    elif tag in MAY_WRAP or _names_aside(labels):
                        marks = (*marks, (at, True))
                stack.append((tag, f"{path}/{'.'.join([tag, *re.findall(r'[a-z_-]+', labels)])}", marks))
    block()
    return [(path, text, linked) for path, text, linked, marks in blocks if all(mark in wraps for mark, _ in marks)]


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def _scores(blocks: list[tuple[str, str, int]]) -> Counter[str]:
    """Every container's running text, less its link text."""
    scores: Counter[str] = Counter()
    for path, text, linked in blocks:
        at = len(path)
        while at > 0:
            scores[path[:at]] += len(text) - 2 * linked
            at = path.rfind("/", 0, at)
    return scores


def _grown(container: str, scores: Counter[str]) -> str:
    """The container, or one around it if that adds to the score; at most the article or the part of the body that it is in."""
    at = container
    while (above := at.rpartition("/")[0]) and not {at.rpartition("/")[2].split(".")[0]} & {"article", "main", "body"} and above.rpartition("/")[2].split(".")[0] not in ("body", "html"):
        at = above
        if scores[at] < scores[container]:
            break
        if scores[at] > scores[container]:
            container = at
    return container


def main_container(page: str) -> str:
    """Path of the page's best container; empty if it has no text."""
    scores = _scores(text_blocks(page))
    most = max(scores.values(), default=0)
    within = [path for path, score in scores.items() if 2 * score >= most]
    return _grown(max(within, key=lambda path: (path.count("/"), scores[path], path)), scores) if within else ""


def extract(page: str, container: str | None) -> str:
    """Text of a page in its host's container, or in its own best one if it lacks that.

    The container grows where this page has more text around it than others, such as an introduction.
    """
    blocks = text_blocks(page)
    if container and any(_within(path, container) for path, _, _ in blocks):
        container = _grown(container, _scores(blocks))
    else:
        container = main_container(page)
    return "\n\n".join(text for path, text, _ in blocks if not container or _within(path, container))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text (blocks joined by an empty line) and n_chars of each page.

    A null html counts as empty and gives empty text.  Pages without a url vote
    together.  Every input row gives one row, repeated rows included; other
    columns are ignored.
    """

    def nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            paths = [main_container(h or "") for h in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(paths, pa.string())], ["host", "container"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [extract(h or "", c) for h, c in zip(b.column(2).to_pylist(), b.column(3).to_pylist())]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)).alias("host")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("string").alias("html"), host)
    votes = map_batches(pages.select("host", "html"), nominate, "host string, container string").where("container <> ''")
    votes = votes.groupBy("host", "container").agg(F.count("*").alias("n"))
    winners = stored(votes.groupBy("host").agg(F.max(F.struct("n", "container"))["container"].alias("container")), "host-paths")
    return map_batches(
        pages.join(winners, "host", "left").select("page_id", "url", "html", "container"), read, "page_id long, url string, text string, n_chars long"
    )
