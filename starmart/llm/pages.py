"""Extract the main text of web pages by removing each site's template.

Every element's subtree is hashed, and Spark counts on how many pages of its host it stands. Subtrees
that recur on many of them belong to the site's template and are deleted, as are elements whose
name, role or class says that they aren't part of an article. What is left of the article is its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

# Quotes count only where an attribute's value begins.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements without an end tag, whose content isn't markup, and that stand within a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset("a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Controls, which belong to the text where they stand within a line of it.
CONTROLS = frozenset(("button", "label"))
#: Elements and words in class, id or role that mark what isn't article text.
ASIDE_ELEMENTS = frozenset("aside button canvas dialog footer form head header input label menu nav object select svg video audio".split()) | RAW
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsored subscribe".split()
)
#: Words that say nothing of their own beside one of these, as in `comments-area`.
PLAIN_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form global group inner item items left links list main outer "
    "page post posts primary right secondary section site stories story top widget widgets wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: A subtree is part of the template if it stands beside this share of a host's articles, and so many that it is no mere quotation.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 3
#: Subtrees of so many characters, other than paragraphs, are already part of it at this share and number: each language or section of a site may
#: have its own menu. The number is high, as an article may be published again with small changes.
LONG_SUBTREE, LONG_SHARE, LONG_PAGES = 100, 0.01, 100
PARAGRAPHS = frozenset("p blockquote pre li dd td".split())
#: Stands for a subtree that every page has, to count the host's articles.
EVERY_PAGE = 0
#: Tasks that the pages of one host are dealt to, at most.
HOST_PARTS = 64


def names_aside(token: str) -> bool:
    """Whether a whole class, id or role says that an element isn't article text: `site-footer` does, `no-sidebar` doesn't."""
    words = {word for word in re.split(r"[^a-z]+", token.lower()) if len(word) > 1}
    return not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | PLAIN_WORDS


class Page:
    """The elements of a page in order, and its runs of text. Unclosed elements end with their parents."""

    def __init__(self, source: str) -> None:
        self.source = source
        self.names, self.parents, self.starts, self.ends, self.aside = ["html"], [0], [0], [len(source)], [False]
        #: Elements whose class, id or role names them aside.
        self.named_aside: list[int] = []
        #: (element, text), or (element, None) where a block begins or ends.
        self.runs: list[tuple[int, str | None]] = []
        open_elements, at = [0], 0
        #: How many elements of each name are open.
        self.open_names: Counter[str] = Counter()
        # After the last > there are no more tags, only text.
        last = source.rfind(">")
        while at <= last and (match := _TOKEN.search(source, at)):
            if match.start() > at:
                self.runs.append((open_elements[-1], source[at : match.start()]))
            at = match.end()
            if match[2] is None:
                continue
            name = match[2].lower()
            if name not in INLINE:
                self.runs.append((open_elements[-1], None))
            elif name == "br":
                self.runs.append((open_elements[-1], " "))
            if match[1]:
                self._close(open_elements, name, match.start(), at)
                continue
            if name not in INLINE:
                self._close_paragraph(open_elements, name, match.start())
            number = len(self.names)
            before = self.runs[-1] if self.runs else (0, None)
            in_line = name in CONTROLS and before[0] == open_elements[-1] and bool(before[1] and before[1].strip())
            self.names.append(name)
            self.parents.append(open_elements[-1])
            self.starts.append(match.start())
            self.ends.append(at)
            # A form may hold the whole page, and an article's header its title.
            self.aside.append(name in ASIDE_ELEMENTS and name != "form" and not in_line and not (name == "header" and self.open_names["article"]))
            if name == "form":
                self.named_aside.append(number)
            elif "=" in match[3] and name not in ("html", "body") and not self.aside[number]:
                # Headings and sections of an article have ids to link to, made from their titles.
                titled = name in HEADINGS or name == "section" and self.open_names["article"] > 0
                values = [value.strip("\"'") for key, value in _ATTRIBUTE.findall(match[3]) if not (titled and key.lower() == "id")]
                if any(names_aside(token) for value in values for token in value.split()):
                    self.named_aside.append(number)
            if name in RAW:
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(source, at)
                at = self.ends[number] = end.end() if end else len(source)
            elif name not in VOID:
                open_elements.append(number)
                self.open_names[name] += 1
        if at < len(source):
            self.runs.append((open_elements[-1], source[at:]))
        for number in open_elements:
            self.ends[number] = len(source)
        if self.named_aside:
            self._drop_named()

    def _drop_named(self) -> None:
        """Mark the elements that are named aside, but none that holds the article.

        That is one with most of the page's text and its first <main>, or else <h1>, <article> or paragraph.
        """
        dropped = self.within(self.aside)
        sizes = self.text_sizes(dropped)
        firsts = (next((n for n, name in enumerate(self.names) if name == mark and not dropped[n]), None) for mark in ("main", "h1", "article", "p"))
        at, holders = next((n for n in firsts if n is not None), 0), set()
        while at:
            holders.add(at)
            at = self.parents[at]
        for number in self.named_aside:
            self.aside[number] = number not in holders or 2 * sizes[number] <= sizes[0]

    def within(self, marked: list[bool]) -> list[bool]:
        """Whether each element is marked or stands in one that is."""
        marked = list(marked)
        for number in range(1, len(marked)):
            marked[number] = marked[number] or marked[self.parents[number]]
        return marked

    def text_sizes(self, dropped: list[bool]) -> list[int]:
        """How much text each element holds, without the dropped ones and white space at the ends of runs."""
        sizes = [0] * len(dropped)
        for element, text in self.runs:
            if text is not None and not dropped[element]:
                sizes[element] += len(text.strip())
        for number in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[number]] += sizes[number]
        return sizes

    def _close(self, open_elements: list[int], name: str, start: int, end: int) -> None:
        """End the last open element of that name, and those in it where its end tag starts."""
        if not self.open_names[name]:
            return
        for depth in range(len(open_elements) - 1, 0, -1):
            if self.names[open_elements[depth]] == name:
                for number in open_elements[depth + 1 :]:
                    self.ends[number] = start
                self.ends[open_elements[depth]] = end
                self._end_from(open_elements, depth)
                return

    def _end_from(self, open_elements: list[int], depth: int) -> None:
        self.open_names.subtract(self.names[number] for number in open_elements[depth:])
        del open_elements[depth:]

    def _close_paragraph(self, open_elements: list[int], name: str, start: int) -> None:
        """A block ends an open paragraph, and a list item the one before."""
        ended = "li" if name == "li" else "p"
        if not self.open_names[ended]:
            return
        for depth in range(len(open_elements) - 1, 0, -1):
            open_name = self.names[open_elements[depth]]
            if open_name == ended:
                for number in open_elements[depth:]:
                    self.ends[number] = start
                self._end_from(open_elements, depth)
                return
            if open_name not in INLINE:
                return

    def hashes(self) -> list[int]:
        """A hash of each element's subtree."""
        return [xxhash.xxh3_64_intdigest(self.source[a:b].encode("utf-8", "replace")) - (1 << 63) for a, b in zip(self.starts, self.ends)]

    def text(self, template: frozenset[int]) -> str:
        """The article's blocks, one a line, without the template's subtrees and what stands beside the article."""
        dropped = list(self.aside)
        if template:
            dropped = [a or h in template for a, h in zip(dropped, self.hashes())]
        dropped = self.within(dropped)
        sizes, inside = self.text_sizes(dropped), [True] * len(dropped)
        # Articles that hold little of the text are teasers beside it; <main> holds whatever text the page is about.
        for root, share in (("article", 0.5), ("main", 0)):
            found = [name == root and not dropped[number] for number, name in enumerate(self.names)]
            if any(held and sizes[number] > share * sizes[0] for number, held in enumerate(found)):
                inside = self.within(found)
                break
        blocks: list[list[str]] = [[]]
        for element, text in self.runs:
            if text is None:
                blocks.append([])
            elif inside[element] and not dropped[element]:
                blocks[-1].append(text)
        lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks if block)
        return "\n".join(line for line in lines if line)


def host_of(url: str = "url") -> F.Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): hashes of the subtrees that recur on many pages of a host.

    Pages with the same article count once, so a copied article is no template. A page has a bounded number of elements and each recurs on a fixed share of the pages at least,
    so a host's list stays short however many pages it has.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host, source in zip(batch["host"], batch["html"]):
                page = Page(source)
                hashes = page.hashes()
                article = next((hashes[page.names.index(root)] for root in ("article", "main", "body") if root in page.names), hashes[0])
                long = {subtree: end - start >= LONG_SUBTREE and name not in PARAGRAPHS
                        for subtree, name, start, end in zip(hashes, page.names, page.starts, page.ends)}
                found += [(host, subtree, article, is_long) for subtree, is_long in (long | {EVERY_PAGE: False}).items()]
            yield pd.DataFrame(found, columns=["host", "subtree", "article", "long"])

    parsed = pages.where("html is not null").select(host_of().alias("host"), "html").where("host != ''")
    standing = parsed.mapInPandas(subtrees, "host string, subtree bigint, article bigint, long boolean").distinct()
    counts = stored(standing.groupBy("host", "subtree", "long").count(), "subtree-counts")
    total = counts.where(F.col("subtree") == EVERY_PAGE).select("host", F.col("count").alias("pages"))
    recurring = counts.where((F.col("subtree") != EVERY_PAGE) & (F.col("count") >= TEMPLATE_PAGES)).join(total, "host")
    by_length = F.col("long") & (F.col("count") >= LONG_PAGES) & (F.col("count") >= LONG_SHARE * F.col("pages"))
    common = recurring.where((F.col("count") >= TEMPLATE_SHARE * F.col("pages")) | by_length)
    return common.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text (one block a line) and n_chars, its code points.

    Character references are decoded and white space within a block is one space. A page without html or
    without an article's text has an empty text; one without a host in its url has no template. Repeated rows are all kept;
    an empty table gives no rows; other columns are ignored.
    """

    def text(sources: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(s or "").text(frozenset(() if t is None else t)) for s, t in zip(sources, templates)], dtype=object)

    # A host's template is short, so copies of it let the pages of a large host go to many tasks.
    copies = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("_part")
    templates = site_templates(pages).select(F.col("host").alias("_host"), "template", copies)
    part = F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS))
    joined = pages.select("page_id", "url", "html").join(templates, (host_of() == F.col("_host")) & (part == F.col("_part")), "left")
    found = joined.select("page_id", "url", F.pandas_udf(text, "string")("html", "template").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
