"""Main text of web pages by deducing the template that the pages of a host share.

Every element of a page is named by its path. Elements that occur equally often on each
page of a host form an equivalence class, and the class that holds the page's root is the
template: its elements nest and occur once on every page. Text between template elements
fills slots. The slots that carry the article are kept; those for navigation, notices,
adverts, comments and the like, and those that say the same on every page, are not.
"""

from __future__ import annotations

import collections
import hashlib
import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.session import materialize

# A quote only opens a value after "=". A tag that the next "<" cuts off is text, so that broken pages
# are read in one pass.
_ATTRIBUTES = r"(?:[^<>\"'=]|=\s*+(?:\"[^\"]*\"|'[^']*')?|[\"'])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|svg|title)\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+>|<(/?)([a-z][^\s/<>]*+)(" + _ATTRIBUTES + ")>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that begin and end a block of text.
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new one of the same kind ends.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}}
#: Elements that hold parts of a page rather than a single piece of text.
CONTAINERS = set("html body div section td center".split())
#: Elements whose text is never part of an article.
ASIDE = set("nav aside footer form button select menu dialog fieldset head header".split())
#: Words in class, id or role that mark such parts.
MARKS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
            "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
            "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = {"article", "main"}


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Path of open block elements, text, and length of the text in links, of every block of a page.

    An element also comes, without text, when it begins. The path names elements by tag,
    class, id and role. A missing end tag ends with the element around it.
    """
    path: list[str] = []
    text: list[str] = []
    linked, link, at = 0, False, 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int]]:
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            yield tuple(path), whole, linked

    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        linked += (token.start() - at) * link
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        elif tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        text, linked = [], 0
        if token[2]:
            open_ = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(" ")[0] == tag), None)
            if open_ is not None:
                del path[open_:]
            continue
        inner = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(" ")[0] not in ("p",)), -1)
        if "p" in {x.split(" ")[0] for x in path[inner + 1:]}:
            del path[inner + 1:]  # a block ends an open paragraph
        if path and path[-1].split(" ")[0] in SELF_ENDING.get(tag, ()):
            path.pop()
        if tag not in VOID:
            names = " ".join(f"{n[0].lower()}={''.join(n[1:]).strip()}" for n in _NAMES.findall(token[4] or ""))
            path.append(f"{tag} {names}".strip())
            yield tuple(path), "", 0
    text.append(page[at:])
    yield from block()


def marked(path: tuple[str, ...], article: int = 0) -> list[str] | None:
    """Elements of a path whose class, id or role marks an aside; None if one is an aside by its tag.

    A header inside an article holds the article's own title and counts as part of it. The first ``article``
    elements are known to lead to an article, and only those below are judged.
    """
    inside, found = article > 0, []
    for i, element in enumerate(path[article:], article):
        tag, _, names = element.partition(" ")
        if not (tag == "header" and inside):
            if tag in ASIDE:
                return None
            if tag not in ("html", "body") and tag not in ARTICLE and MARKS & set(re.split(r"[^a-z]+", names.lower())):
                found.append("/".join(path[:i + 1]))
        inside = inside or tag in ARTICLE
    return found


def aside(path: tuple[str, ...], around: set[str], article: int = 0) -> bool:
    """Whether an element on the path is no part of an article; names of elements ``around`` the article don't count."""
    found = marked(path, article)
    return found is None or not around.issuperset(found)


def _hash(text: str) -> int:
    return int(np.frombuffer(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), np.int64)[0]) >> 20


def host_of(url: str | None) -> str:
    """Host name of an address; empty if there is none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def element_statistics(df: DataFrame, url: str, page: str) -> DataFrame:
    """For each host and element path: occurrence vector, pages, text, linked text, and one text hash.

    The vector's fingerprint is a sum over pages of the count times a hash of the page, so equal
    fingerprints mean equal vectors, and tasks add up their part before anything is shuffled.
    """
    columns = ["host", "path", "vector", "pages", "count", "chars", "linked", "low", "high"]

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[str, str], list[int]] = {}

        def out() -> pd.DataFrame:
            return pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=columns)

        for frame in frames:
            for address, source in zip(frame[url], frame[page], strict=True):
                host, source = host_of(address), source or ""
                seen: dict[tuple[str, ...], list] = {}
                for path, text, linked in text_blocks(source):
                    own = seen.setdefault(path, [0, 0, 0, []])
                    own[0] += not text
                    own[1] += len(text)
                    own[2] += min(linked, len(text))
                    own[3].append(text)
                mark = _hash(f"{address} {source}")
                for path, (count, chars, linked, texts) in seen.items():
                    said = _hash("\n".join(texts))
                    s = sums.setdefault((host, "/".join(path)), [0, 0, 0, 0, 0, said, said])
                    for i, v in enumerate((count * mark, 1, count, chars, linked)):
                        s[i] += v
                    s[0] &= (1 << 62) - 1
                    s[5], s[6] = min(s[5], said), max(s[6], said)
            if len(sums) > 100_000:
                yield out()
                sums.clear()
        yield out()

    found = df.select(url, page).mapInPandas(collect, ", ".join(f"{c} {'string' if c in ('host', 'path') else 'long'}" for c in columns))
    return found.groupBy("host", "path").agg(
        F.expr("sum(cast(vector as decimal(38,0))) % 4611686018427387904").alias("vector"),
        *(F.sum(c).alias(c) for c in ("pages", "count", "chars", "linked")), F.min("low").alias("low"), F.max("high").alias("high"))


def deduce_templates(statistics: DataFrame) -> DataFrame:
    """``host, article, constant, around``: template paths that hold the article, slots that never change, and wrappers.

    The template is the class of the element that is on most pages and never repeats there. An
article element of the template is taken if there is one, else the innermost template
    container with at least half of the host's unlinked running text, and main headings of the template outside
    it that differ from page to page.

    Wrappers are elements named like an aside ("has-sidebar") that hold the article all the
    same: nine tenths of the running text, or over half of it with an article element or
    main heading of the template. Long comments below an article have neither.
    """
    def deduce(paths: pd.DataFrame) -> pd.DataFrame:
        host = paths["host"].iloc[0]
        pages = paths["pages"].max()
        names = [tuple(p.split("/")) for p in paths["path"]]
        classes = paths.assign(once=paths["count"] == paths["pages"]).query("once").groupby("vector")
        size = classes["path"].size()[classes["pages"].max() == pages] if len(classes) else pd.Series(dtype=int)
        root = size.idxmax() if len(size) else None
        held, chosen = collections.Counter(), set()
        total = 0
        for n, v, c, k in zip(names, paths["vector"], paths["chars"], paths["linked"], strict=True):
            wrappers = marked(n)
            if wrappers is not None:
                total += max(0, c - k)
                held.update(dict.fromkeys(wrappers, max(0, c - k)))
                if v == root and n[-1].split(" ")[0] in {*ARTICLE, "h1"}:
                    chosen.update(wrappers)
        around = {w for w, c in held.items() if 10 * c >= 9 * total > 0 or w in chosen and 2 * c > total}
        template = [n for n, v in zip(names, paths["vector"], strict=True) if v == root and not aside(n, around)]
        running = {n: max(0, c - k) for n, c, k in zip(names, paths["chars"], paths["linked"], strict=True) if not aside(n, around)}
        articles = [n for n in template if n[-1].split(" ")[0] in ARTICLE]
        total = sum(running.values())
        if not articles:
            inside = {t: sum(c for n, c in running.items() if n[:len(t)] == t) for t in template}
            held = [t for t in template if t[-1].split(" ")[0] in CONTAINERS and 2 * inside[t] >= total > 0]
            articles = sorted(held, key=len)[-1:]
            for n, v, low, high in zip(names, paths["vector"], paths["low"], paths["high"], strict=True):
                bare = tuple(e for e in n if e.split(" ")[0] != "header")
                if articles and v == root and n[-1].split(" ")[0] == "h1" and (low != high or pages <= 2) and not aside(bare, around):
                    articles += [n] if n[:len(articles[0])] != articles[0] else []
        constant = [p for p, n, low, high, count in zip(paths["path"], names, paths["low"], paths["high"], paths["pages"], strict=True)
                    if low == high and count == pages > 2 and running.get(n) and not any(n[:len(a)] == a for a in articles)]
        return pd.DataFrame({"host": [host], "article": [["/".join(a) for a in articles]], "constant": [constant],
                             "around": [sorted(around)]})

    return statistics.withColumn("vector", F.col("vector").cast("long")).groupBy("host").applyInPandas(
        deduce, "host string, article array<string>, constant array<string>, around array<string>")


def main_text(page: str, articles: list[tuple[str, ...]], constant: set[str], around: set[str]) -> str:
    """Blocks of a page that fill article slots, joined by line ends.

    A page that departs from its host's template is read by its own article element or,
    without one, in all parts that are no asides.
    """
    whole = [(path, text) for path, text, _ in text_blocks(page) if text]
    inside = [text for path, text in whole if any(path[:len(a)] == a and not aside(path, around, len(a)) for a in articles)]
    blocks = [(path, text) for path, text in whole if not aside(path, around)]
    inside = inside or [text for path, text in blocks if any(e.split(" ")[0] in ARTICLE for e in path)]
    return "\n".join(inside or [text for path, text in blocks if "/".join(path) not in constant])


def extract_main_text(df: DataFrame, url: str = "url", page: str = "html", text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add the main text of every page, found through the template of its host.

    Null and empty pages have an empty text; pages without a host form a host of their own.
    Templates of a hundred thousand hosts at a time go to the tasks; pages are never shuffled.
    """
    keep = [c for c in df.columns if c != text] if keep is None else keep
    templates = materialize(deduce_templates(element_statistics(df, url, page)), "templates")
    context = df.sparkSession.sparkContext

    def extracted(df: DataFrame, known: dict, last: bool) -> DataFrame:
        shared = context.broadcast(known)

        def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = []
                for address, source, done in zip(frame[url], frame[page], frame["_text"], strict=True):
                    template = shared.value.get(host_of(address))
                    found.append(main_text(source or "", *template) if template else done)
                yield frame[held].assign(**{text if last else "_text": found})

        held = keep if last else list(dict.fromkeys([*keep, url, page]))
        schema = df.select(*held, F.lit("").alias(text if last else "_text")).schema
        return df.select(*dict.fromkeys([*keep, url, page, "_text"])).mapInPandas(extract, schema)

    df = df.withColumn("_text", F.lit(""))
    known: dict = {}
    for host, article, constant, around in templates.toLocalIterator():
        if len(known) == 100_000:
            df, known = extracted(df, known, False), {}
        known[host] = ([tuple(a.split("/")) for a in article], set(constant), set(around))
    return extracted(df, known, True)
