"""Main text of web pages by the style tree of their site.

The elements of all pages of a host are merged into one tree, by their paths of tag
and class names.  A node of the tree is important if its content differs from page to
page: its importance is the entropy of its texts over the pages that have it, as a
share of the most that it could be.  Branches that most pages share with much the same
text, such as menus and footers, are removed from each page.  The tree can't tell an
advert that changes with every page from an article, nor judge a page without others of its
site.  There the presentation decides: names that mark menus, adverts, forms and the
like, and the article's own mark, outside of which nothing stays.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.session import materialize

#: Elements that never hold article text, and those whose content is not markup.
NOISE_TAGS = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg "
                       "template textarea title".split())
RAW_TAGS = frozenset("iframe noscript script style textarea title".split())
#: Words in class, id and role attributes that mark such elements.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form login menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
#: These hold a title inside an article, and the site's name elsewhere.
HEADER_WORDS = frozenset({"header", "masthead"})
MAIN_TAGS = frozenset({"article", "main"})
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                        "strike strong sub sup time tt u var wbr".split())
#: An element that ends when one of the others on its line begins, unless an element of the last column lies between.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "option": ({"option"}, {"select"}), "body": ({"head"}, set())}

#: A branch is judged if two different pages or more, and this share of the host's pages, have it.
LEAST_SHARE = 0.5
#: Below this share of the possible entropy, a branch tells more about the site than about its pages.
LEAST_IMPORTANCE = 0.3

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
                     re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

Block = tuple[int, bool, bool, str]


class _Page:
    """Reads one page into blocks of text, each with its path in the style tree."""

    def __init__(self, source: str):
        self.open: list[tuple[str, int, bool, bool]] = [("", 1, False, False)]
        self.blocks: list[Block] = []
        self.text: list[str] = []
        at, length = 0, len(source)
        while at < length:
            found = _MARKUP.search(source, at)
            self._add(source[at:found.start() if found else length])
            if not found:
                break
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._end(tag)
                else:
                    self._start(tag, found[3])
                    if tag in RAW_TAGS:
                        end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)", re.IGNORECASE).search(source, at)
                        at = end.start() if end else length
        self._flush()

    def _add(self, text: str) -> None:
        if text:
            self.text.append(text)

    def _flush(self) -> None:
        if self.text:
            words = html.unescape("".join(self.text)).split()
            if words:
                self.blocks.append((self.open[-1][1], self.open[-1][3], self.open[-1][2], " ".join(words)))
            self.text = []

    def _pop_to(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._flush()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def _start(self, tag: str, attributes: str) -> None:
        inline = tag in INLINE_TAGS
        if not inline:
            if tag in CLOSED_BY:
                self._pop_to(*CLOSED_BY[tag])
            elif tag not in VOID_TAGS:
                self._pop_to({"p"}, {"button", "table", "td", "th", "object"})
            self._flush()
        if tag in VOID_TAGS:
            return
        _, path, noise, main = self.open[-1]
        words, names = set(), tag
        if attributes and not attributes.isspace():
            for name, value in _ATTRIBUTE.findall(attributes):
                if name.lower() == "hidden":
                    noise = True
                else:
                    words.update(_WORD.findall(value.lower()))
            names = " ".join([tag, *sorted(words)])
        noise = noise or tag in NOISE_TAGS or bool(words & NOISE_WORDS) or (
            not main and (tag == "header" or bool(words & HEADER_WORDS)))
        main = not noise and (main or tag in MAIN_TAGS or "role" in attributes.lower() and "main" in words)
        if inline and noise and not self.open[-1][2]:
            self._flush()
        if not inline or noise:
            path = xxhash.xxh64_intdigest(names, path & 0xFFFFFFFFFFFFFFFF)
        self.open.append((tag, path, noise, main))

    def _end(self, tag: str) -> None:
        if tag in VOID_TAGS:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE_TAGS or self.open[i][2]:
                    self._flush()
                del self.open[i:]
                return


def page_blocks(source: str | None) -> list[Block]:
    """``(path, whether in the article, whether marked as no part of it, text)`` of all blocks of the page."""
    return _Page(source or "").blocks


def main_text(blocks: list[Block], unimportant: set[int] = frozenset()) -> str:
    """The blocks that the site's tree leaves and that the presentation doesn't mark as something else."""
    marked = any(main for _, main, _, _ in blocks)
    return " ".join(text for path, main, noise, text in blocks
                    if (main or _signed(path) not in unimportant) and not noise and main >= marked)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _nodes(pages: pa.Array) -> pa.Array:
    """The path and text hash of each block of each page, with a hash of the page; the root has the latter only."""
    found = []
    for page in pages.to_pylist():
        blocks = page_blocks(page)
        whole = _signed(xxhash.xxh64_intdigest(main_text(blocks)))
        texts: dict[int, list[str]] = {}
        for path, _, _, text in blocks:
            texts.setdefault(path, []).append(text)
        found.append([{"path": 0, "content": whole, "page": whole}] + [
            {"path": _signed(path), "content": _signed(xxhash.xxh64_intdigest("\n".join(t))), "page": whole}
            for path, t in texts.items()])
    return pa.array(found, pa.list_(pa.struct([("path", pa.int64()), ("content", pa.int64()), ("page", pa.int64())])))


def _extract(pages: pa.Array, unimportant: pa.Array) -> pa.Array:
    found = []
    for page, paths in zip(pages.to_pylist(), unimportant.to_pylist(), strict=True):
        found.append(main_text(page_blocks(page), set(paths or ())))
    return pa.array(found, pa.string())


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def unimportant_branches(pages: DataFrame, host: str, source: str) -> DataFrame:
    """``(host, unimportant)``: the paths that most pages of a host share with much the same text.

    Pages with equal text count once, so copies of a page do not make it unimportant.
    """
    nodes = (pages.select(F.col(host).alias("host"), F.explode(F.arrow_udf(
        _nodes, "array<struct<path: long, content: long, page: long>>")(source)).alias("n"))
        .select("host", "n.*").distinct().groupBy("host", "path", "content").count())
    # Stored, as it is read twice below and each reading would parse all pages.
    tree = materialize(nodes.groupBy("host", "path").agg(
        F.sum("count").alias("pages"), F.sum(F.col("count") * F.log("count")).alias("together")))
    entropy = F.log("pages") - F.col("together") / F.col("pages")
    roots = tree.where("path = 0").select("host", F.col("pages").alias("all_pages"))
    judged = tree.where((F.col("path") != 0) & (F.col("pages") > 1)
                        & (entropy < LEAST_IMPORTANCE * F.log("pages")))
    return (judged.join(roots, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
            .groupBy("host").agg(F.collect_set("path").alias("unimportant")))


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", name: str = "text") -> DataFrame:
    """Add ``name``, the main text of every page, empty if there is none.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by one space in page order.  A null page is empty.  Pages without
    a usable address form one site.
    """
    site = next(c for c in map("site_host{}".format, range(len(pages.columns) + 1)) if c not in pages.columns)
    hosted = pages.withColumn(site, host_of(F.col(url)))
    # Stored before the join, so that Spark can split the pages of a very large site over tasks.
    removed = materialize(unimportant_branches(hosted, site, source))
    joined = hosted.join(removed, hosted[site] == removed["host"], "left")
    text = F.arrow_udf(_extract, "string")(hosted[source], removed["unimportant"])
    return joined.select(*(hosted[c] for c in pages.columns if c != name), text.alias(name))
