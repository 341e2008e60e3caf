"""Main text of web pages, found by the template that the pages of a site share.

1. The tokens of a page are its block elements, told apart by their path of ancestors with
   class and id, and the lines of text outside menus and the like, with their path.  A token's occurrence vector says how often it stands in each page of its site.
   Over all pages a 64-bit signature of the vector is summed up, so a site of any size needs no
   more room than its tokens.
2. Tokens with the same vector form an equivalence class.  A class is valid if it stands on most
   pages, has at least three tokens or repeats nothing, and its tokens lie inside other valid ones.
   Nested into each other, the valid classes are the site's template.
3. The places between template tokens are the slots that each page fills.  Slots inside menus,
   headers, footers, adverts and the like are dropped.  The main slot is the article; without one,
   an element named like it that holds nearly all of the remaining text, or else all that remains.
4. Each page yields what it has in the main slot, without the lines that stand on most pages of
   the site.  A page with no other text keeps them.  Sites with few pages use the template of all.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.llm.words import mix, slices
from flowlearn.session import stored

LEAST_PAGES, SUPPORT, NEARLY_ALL = 5, 0.6, 0.95
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = frozenset(
    "html head title body main article section nav header footer aside form fieldset div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr caption blockquote pre figure figcaption address details summary dialog button hgroup menu".split())
_CLOSES_P = _BLOCKS - {"html", "head", "title", "body", "button"}
_ENDS_ITS_LIKE = frozenset("li dt dd tr p".split())
_ASIDE_TAGS = frozenset("head nav header footer aside form button menu dialog fieldset".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|sidebar\w*|aside|"
    r"cookies?\w*|consent|gdpr|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|respond|share\w*|social|"
    r"related|recommend\w*|login|search|pagination|pager|widget|contentinfo|complementary|navigation)(?:$|[-_ ])", re.I)
_MAIN = re.compile(r"(?:^|/)(?:article|main)(?:\.|$)|(?:^|[. _-])(?:article|main|content|post|entry)(?:$|[-_ /])", re.I)


class Text(NamedTuple):
    """A run of text: the path of block elements around it and a number that changes with each block."""

    path: str
    block: int
    text: str


def parse(html: str) -> tuple[Counter, list[Text]]:
    """How often each path stands in the page, and its text in order.  Tags that never close do no harm."""
    counts, texts = Counter([""]), []
    stack: list[tuple[str, str]] = []  # tag and path of the open blocks
    block = at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            texts.append(Text(stack[-1][1] if stack else "", block, html[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in ("td", "th", "br"):
            texts.append(Text(stack[-1][1] if stack else "", block, " "))
        if tag not in _BLOCKS:
            continue
        block += 1
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and (stack[-1][0] == tag and tag in _ENDS_ITS_LIKE or stack[-1][0] == "p" and tag in _CLOSES_P):
            stack.pop()
        names = sorted(" ".join(v for v in found[1:] if v) for found in _NAMED.findall(m[4])) if m[4] else []
        path = (stack[-1][1] + "/" if stack else "") + ".".join([tag, *(n.replace("/", " ") for n in names)])
        stack.append((tag, path))
        counts[path] += 1
    if at < len(html):
        texts.append(Text(stack[-1][1] if stack else "", block, html[at:]))
    return counts, texts


@functools.lru_cache(maxsize=100_000)
def is_aside(path: str, slot: str = "") -> bool:
    """Whether any element of the path, below the slot, is a menu, header, footer, advert or the like."""
    below, in_article = slot.count("/") + 1 if slot else 0, False
    for depth, step in enumerate(path.split("/")):
        tag, *names = step.split(".")
        # The header inside an article holds its title.
        if depth >= below and not (tag == "header" and in_article):
            if tag in _ASIDE_TAGS:
                return True
            if names and tag not in ("html", "body", "article", "main") and any(map(_ASIDE_NAMES.search, names)):
                return True
        in_article |= tag == "article"
    return False


def main_slots(template: Collection[str], chars: dict[str, int]) -> list[str]:
    """The template paths that hold the main text.

    ``chars`` has the text length directly inside each path, and for "" that of all text outside asides.
    """
    named = [p for p in template if _MAIN.search(p.rpartition("/")[2]) and not is_aside(p)]
    for tag in ("article", "main", ""):
        slots = [p for p in named if p.rpartition("/")[2].startswith(tag)]
        slots = [p for p in slots if not any(p.startswith(q + "/") for q in slots)]
        held = sum(n for p, n in chars.items() if not is_aside(p) and any(p == q or p.startswith(q + "/") for q in slots))
        if slots and (tag or held >= NEARLY_ALL * chars[""]):
            return slots
    return [""]


def text_sizes(texts: list[Text]) -> Counter:
    """Length of the text directly inside each path, and for "" that of all text outside asides."""
    size, whole = Counter(), 0
    for t in texts:
        n = len(t.text)
        size[t.path] += n
        whole += 0 if is_aside(t.path) else n
    size[""] = whole
    return size


def text_lines(texts: list[Text], slots: list[str]) -> list[tuple[str, str]]:
    """Path and text of each block in the slots, with single spaces; blank ones are left out."""
    blocks: dict[int, tuple[str, list[str]]] = {}
    known: dict[str, bool] = {}
    for t in texts:
        if t.path not in known:
            slot = next((s for s in slots if not s or t.path == s or t.path.startswith(s + "/")), None)
            known[t.path] = slot is not None and not is_aside(t.path, slot)
        if known[t.path]:
            blocks.setdefault(t.block, (t.path, []))[1].append(t.text)
    lines = ((path, " ".join(unescape("".join(parts)).split())) for path, parts in blocks.values())
    return [line for line in lines if line[1]]


def line_token(path: str, line: str) -> str:
    """Names a line of text among the tokens; no path of elements begins like this."""
    return "\n" + hashlib.blake2b(f"{path}\n{line}".encode("utf-8", "replace"), digest_size=12).hexdigest()


def main_text(html: str, slots: list[str], repeated: Collection[str] = ()) -> str:
    """The page's text in the slots, one line per block, without the ``repeated`` lines of the template.

    A page with none of the slots goes by its own elements.
    """
    counts, texts = parse(html)
    slots = [s for s in slots if s in counts] or main_slots(counts, text_sizes(texts))
    lines = text_lines(texts, slots)
    own = [line for line in lines if line_token(*line) not in repeated] if repeated else lines
    return "\n".join(line for _, line in own or lines)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per site and path: pages, occurrences, text directly inside, and the signature of the occurrence vector."""
    for whole in batches:
        for batch in slices(whole, "html"):
            found: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
            keys = mix(batch.column("page").to_numpy().view(np.uint64))
            for site, key, html in zip(batch.column("site").to_pylist(), keys, batch.column("html")):
                counts, texts = parse(html.as_py())
                size = text_sizes(texts)
                # Below every article, as its header isn't an aside.
                articles = [p for p in counts if p.rpartition("/")[2].split(".")[0] == "article" and not is_aside(p)]
                counts.update(line_token(*line) for line in text_lines(texts, [*articles, ""]))
                signs = mix(key + np.fromiter(counts.values(), np.uint64, len(counts))).view(np.int64).tolist()
                for (path, n), sign in zip(counts.items(), signs):
                    for of in (site, ""):
                        token = found[of, path]
                        token[0] += 1
                        token[1] += n
                        token[2] += size[path]
                        token[3] ^= sign
            names = ("site", "path", "pages", "count", "chars", "vector")
            rows = [(*k, *v) for k, v in found.items()]
            yield pa.record_batch(dict(zip(names, (pa.array(c) for c in zip(*rows)))))


def nested(template: Iterable[str]) -> set[str]:
    """The tokens whose surrounding elements all belong to the template as well."""
    out: set[str] = set()
    for path in sorted(template, key=lambda p: (p.count("/"), len(p))):
        if "/" not in path or path.rpartition("/")[0] in out:
            out.add(path)
    return out


def _choose_slots(templates: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in templates:
        slots, repeated = [], []
        for tokens in frame["tokens"]:
            elements = [t for t in tokens if not t["path"].startswith("\n")]
            slots.append(main_slots(nested(t["path"] for t in elements if t["valid"]), {t["path"]: t["chars"] for t in elements}))
            repeated.append([t["path"] for t in tokens if t["path"].startswith("\n")])
        yield pd.DataFrame({"site": frame["site"], "slots": slots, "repeated": repeated})


def site_templates(pages: DataFrame) -> DataFrame:
    """site and tokens of each site with enough pages; "" stands for all sites.

    The tokens are those on most pages: path, chars directly inside, and valid for the template's.
    ``pages`` has site, page (a number for the page) and html.
    """
    tokens = pages.mapInArrow(
        _count_tokens, "site string, path string, pages long, count long, chars long, vector long")
    # Most lines stand on one page only; on fewer pages than these nothing is on most pages of a site with enough.
    enough = (F.col("pages") >= SUPPORT * LEAST_PAGES) | (F.col("site") == "") & ~F.col("path").startswith("\n")
    tokens = stored(tokens.groupBy("site", "path").agg(
        F.sum("pages").alias("pages"), F.sum("count").alias("count"), F.sum("chars").alias("chars"),
        F.bit_xor("vector").alias("vector")).where(enough), "page-tokens")
    sites = tokens.where("path = ''").select("site", F.col("pages").alias("all_pages")).where(
        (F.col("all_pages") >= LEAST_PAGES) | (F.col("site") == ""))
    often = tokens.join(sites, "site").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    # On few pages a line can be on most of them by chance.
    often = often.where(~F.col("path").startswith("\n") | (F.col("all_pages") >= LEAST_PAGES))
    classes = often.groupBy("site", "vector", "pages").agg(
        F.collect_list(F.struct("path", "chars")).alias("tokens"), F.max(F.col("count") / F.col("pages")).alias("each"))
    valid = (F.size("tokens") >= 3) | (F.col("each") == 1)
    tokens = classes.withColumn("tokens", F.transform("tokens", lambda t: t.withField("valid", valid)))
    return tokens.groupBy("site").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "html"):
            texts = [main_text(html.as_py(), slots, set(repeated)) for html, slots, repeated in
                     zip(batch.column("html"), batch.column("slots").to_pylist(), batch.column("repeated").to_pylist())]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: its blocks in order, one per line, with single spaces inside.

    Reads page_id, url and html.  Returns one row per row of ``pages``: page_id, url and text.  A null
    html gives an empty text; a page without a url uses the template of all sites.  Character
    references are decoded.  Lines that most pages of the site share are left out.  Nothing else
    inside the main text is dropped or cut.
    """
    html = F.coalesce("html", F.lit(""))
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:www\.)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", site.alias("site"), html.alias("html"))
    templates = site_templates(rows.where("html <> ''").withColumn("page", F.xxhash64("page_id", "html")))
    slots = stored(templates.mapInPandas(_choose_slots, "site string, slots array<string>, repeated array<string>"), "page-slots")
    # One row, whatever the number of pages.
    common = slots.where("site = ''").first()
    common = {"slots": common["slots"], "repeated": common["repeated"]} if common else {"slots": [""], "repeated": []}
    common = {name: F.array(*map(F.lit, values)).cast("array<string>") for name, values in common.items()}
    return (rows.join(slots.where("site <> ''"), "site", "left")
            .select("page_id", "url", "html", *[F.coalesce(name, values).alias(name) for name, values in common.items()])
            .mapInArrow(_extract, "page_id long, url string, text string"))
