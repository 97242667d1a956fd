"""Main text of web pages: the article without menus, notices, adverts and other page furniture.

Markup decides where a page names its parts.  What a page leaves open is decided by the runs of
text that the pages of its host share: a run of `RUN_TOKENS` tokens or more, or a whole shorter
block, is boilerplate if a good part of the host's pages have it (`is_common`).  Blocks that such
runs cover are removed and the others kept.  Runs are found as a table of hashed token windows
grouped by host and window, so a large host is spread over many tasks.

Pages with the same text count as one page, so an article served under several addresses is not
taken for boilerplate.

Defined results for odd input: a null or empty page has no text; a host with fewer than three
different pages with text has no boilerplate; markup that never closes ends with the page; unknown character
references stay as they are; texts of any length are read whole; an empty table gives no rows.  Other columns
are kept, whatever their names, but for one called text, which the result replaces.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm.common import fresh, pack, staged, unpack

#: Shorter runs are set phrases that unrelated texts share.
RUN_TOKENS = 10
#: Share of a block's tokens inside repeated runs from which it counts as boilerplate.
COVERED = 0.5

#: Comments, pictures closed in their own tag, raw elements, other declarations, then tags; a raw element
#: ends with its own end tag.  Names go on up to white space, '/' or '>', so <svg-icon> is no <svg>.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)?/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
UNSEEN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = set("nav footer aside form menu dialog button select head".split())
#: Whole names in class, id or role that stand for page furniture, with '_' written as '-'.
FURNITURE_NAMES = set("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo
promoted promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area comments-section
cookie-banner cookie-bar cookie-consent cookie-notice disqus-thread main-menu main-nav main-navigation nav-bar nav-menu
newsletter-signup page-footer related-articles related-content related-posts search-form share-buttons share-links side-bar
sidebar-left sidebar-right site-footer site-nav site-navigation social-links social-media social-share""".split())


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds page furniture.  The header of an article is part of it, any other is not."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    # The first of repeated attributes holds, as in browsers.
    given = {m[1].lower(): (m[2] or "").strip("\"'").lower() for m in reversed(list(ATTRIBUTE.finditer(attributes)))}
    names = " ".join(given.get(a, "") for a in ("class", "id", "role")).replace("_", "-").split()
    return (not FURNITURE_NAMES.isdisjoint(names) or "hidden" in given or given.get("aria-hidden") == "true"
            or bool(UNSEEN.search(given.get("style", ""))))


def article_holders(tags: list[re.Match]) -> tuple[set[int], set[int]]:
    """Places in `tags` of the elements that hold a <main>, and of those that hold an <article>; an unclosed one ends with the page."""
    ends, opened = {}, defaultdict(list)
    for i, m in enumerate(tags):
        tag = m[3].lower()
        if not m[2]:
            opened[tag].append(i)
            ends[i] = len(tags)
        elif opened[tag]:
            ends[opened[tag].pop()] = i
    holders = []
    for name in ("main", "article"):
        starts = [i for i in ends if tags[i][3].lower() == name]
        holders.append({i for i, end in ends.items() if (k := bisect_right(starts, i)) < len(starts) and starts[k] < end} if starts else set())
    return holders[0], holders[1]


def blocks_of(page: str | None) -> tuple[list[str], list[str], bool]:
    """(blocks in the article, other blocks, whether the page marks an article that has text).

    Furniture is skipped with all it holds, but never around a <main> or the page's first <article>.
    Later articles in furniture are comments and teasers.
    """
    inside: list[str] = []
    outside: list[str] = []
    parts: list[str] = []
    article = skip = 0
    skipped, found, at, place = "", 0, 0, -1
    matches = list(MARKUP.finditer(page or ""))
    with_main, with_article = article_holders([m for m in matches if m[3]])
    open_articles = 0

    def close():
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                (inside if article else outside).append(text)
            parts.clear()

    for m in matches:
        if not skip and m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        place += 1
        closing, tag = m[2], m[3].lower()
        if skip:
            if tag == skipped:
                skip += -1 if closing else 1
            continue
        if tag in BLOCKS:
            close()
        elif tag == "br":
            parts.append(" ")
        if tag in ("article", "main"):
            article = max(0, article - 1) if closing else article + 1
            if tag == "article":
                found += not closing
                open_articles = max(0, open_articles + (-1 if closing else 1))
        elif (not closing and tag not in VOID and place not in with_main and (found or place not in with_article)
              and is_furniture(tag, m[4], bool(open_articles))):
            close()
            skip, skipped = 1, tag
    if not skip and page:
        parts.append(page[at:])
    close()
    return inside, outside, bool(inside)


PARSED = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("loose", T.ArrayType(T.StringType())), T.StructField("marked", T.BooleanType())])


def with_blocks(pages: DataFrame, source: str = "html") -> DataFrame:
    """`pages` without the markup, with the article's text, the blocks outside it and whether an article is marked."""
    kept = [f for f in pages.schema.fields if f.name != source and f.name not in PARSED.names]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(v.as_py()) for v in batch.column(source)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [
                pa.array(["\n".join(x[0]) for x in found], pa.string()), pa.array([x[1] for x in found], pa.list_(pa.string())),
                pa.array([x[2] for x in found], pa.bool_())], names=[f.name for f in kept] + PARSED.names)

    return pages.mapInArrow(parse, T.StructType([*kept, *PARSED.fields]))


def windows(parsed: DataFrame) -> DataFrame:
    """(_host, _at, _page, block, n, at, start): every run of `RUN_TOKENS` tokens in the loose blocks; a shorter block is one run."""
    blocks = parsed.select("_host", "_at", "_page", F.posexplode("loose").alias("block", "words")).withColumn("words", F.split("words", " "))
    starts = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - RUN_TOKENS, F.lit(0))),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i + 1, RUN_TOKENS)).alias("start")))
    return blocks.select("_host", "_at", "_page", "block", F.size("words").alias("n"), F.inline(starts))


def is_common(having: Column, pages: Column) -> Column:
    """Whether a run that `having` of a host's `pages` have is boilerplate: more than half of a few pages, ten of some, a tenth of many."""
    return (pages > 2) & (having > F.greatest(F.least(pages / 2, F.lit(10)), pages / 10))


def extract(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """`pages` without the markup, with `text`: its main text, one line per block."""
    host_name, = fresh(pages, "host")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))
    # The pages' own columns travel in one struct, so that no name clashes.
    rows = pack(pages.withColumn(host_name, host), source).select(
        "_row", F.col("_row")[host_name].alias("_host"), F.monotonically_increasing_id().alias("_at"), source)
    parsed = staged(with_blocks(rows, source).withColumn("_page", F.xxhash64("text", "loose")), "page-blocks")
    open_pages = parsed.where(~F.col("marked") & (F.size("loose") > 0))
    sizes = parsed.where((F.col("text") != "") | (F.size("loose") > 0)).select("_host", "_page").distinct().groupBy("_host").agg(F.count("*").alias("pages"))
    # Most runs are on one page only and leave before the join.
    repeated = (
        windows(parsed).select("_host", "start", "_page").distinct().groupBy("_host", "start").agg(F.count("*").alias("having"))
        .where("having > 1").join(sizes, "_host").where(is_common(F.col("having"), F.col("pages"))).select("_host", "start")
    )
    covered = (
        windows(open_pages).join(repeated, ["_host", "start"])
        .select("_at", "block", "n", F.explode(F.sequence("at", F.least(F.col("at") + RUN_TOKENS, F.col("n")) - 1)).alias("token")).distinct()
        .groupBy("_at", "block", "n").agg(F.count("*").alias("hit")).where(F.col("hit") >= COVERED * F.col("n"))
        .groupBy("_at").agg(F.collect_list("block").alias("boilerplate"))
    )
    unique = F.array_join(F.filter("loose", lambda x, i: ~F.array_contains(F.coalesce("boilerplate", F.array().cast("array<int>")), i)), "\n")
    # Only pages that the runs decide are joined; the others keep their place.
    decided = parsed.where(~F.col("marked")).join(covered, "_at", "left").withColumn("text", unique).drop("boilerplate")
    return unpack(parsed.where("marked").unionByName(decided), pages, source, ("text",))
