"""Main content extraction from web pages, using per-host voting on DOM paths.

Scoring a page in isolation is unreliable, since its article may be shorter than its sidebar.
However, a host renders its pages from a few templates. Each page therefore scores its containers
and votes for the path of tags and classes to the best one. Spark counts the votes per host, and a
second pass extracts each page's text using its host's top paths.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from sellerhouse.llm.page_layout import CONTAINER_TAGS, LIST_TAGS, Element, PageLayout
from sellerhouse.llm.tasks import Columns, map_chunks
from sellerhouse.operators.joins import replicated, spread_join
from sellerhouse.sources.parquet import pin

PATHS_PER_HOST = 4
MIN_VOTES = 2
# Additional paths need at least this fraction of the top path's votes.
MIN_SHARE_OF_LEADER = 0.1

# A container inherits this fraction of a nested one's score, so it must add text to outrank it.
_SCORE_DECAY = 0.7
_ARTICLE_BONUS = 2.0
_BOILERPLATE_WEIGHT = 0.25
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its DOM ``path`` for each input row.

    The text is the article's blocks in page order, joined by one space, with character references
    decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, hidden elements and reader comments are removed, even inside the article.

    ``paths`` can be precomputed with ``select_top_paths``. Each page uses the first of its host's
    paths that matches, falling back to its own highest-scoring container if none matches or it has
    no host. Null or empty ``html`` yields empty text, and malformed markup is parsed on a
    best-effort basis. Duplicate rows are preserved, and other columns are ignored.
    """
    paths = pin(select_top_paths(pages)) if paths is None else paths
    pages_with_host = pages.select(
        col("page_id").cast("bigint"), "url", "html", _host().alias("host")
    )
    # Salt null hosts so that they match no real host and do not all land in one partition.
    join_key = coalesce("host", concat(lit("/"), xxhash64("page_id", "url")))
    pages_with_paths = spread_join(
        pages_with_host.withColumn("host", join_key), replicated(paths), "host", "left"
    )
    return map_chunks(
        pages_with_paths,
        _extract_chunk,
        "page_id bigint, url string, text string, path string",
        "html",
    )


def select_top_paths(pages: DataFrame) -> DataFrame:
    """Return the top ``paths`` per ``host``, newline-separated, by descending votes and then path.

    Votes are pre-aggregated within each task, so a dominant host does not become a hot key.
    """
    pages_with_host = pages.select(_host().alias("host"), "html").where(
        isnotnull("host")
    )
    votes = map_chunks(
        pages_with_host, _vote_for_paths, "host string, path string", "html"
    ).dropna()
    rank_window = Window.partitionBy("host").orderBy(desc("count"), "path")
    top_paths = (
        votes.groupBy("host", "path")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= PATHS_PER_HOST)
        .withColumn("lead", F.max("count").over(rank_window))
        .where(
            col("count") >= greatest(lit(MIN_VOTES), MIN_SHARE_OF_LEADER * col("lead"))
        )
    )
    sorted_paths = sort_array(collect_list(struct("rank", "path")))["path"]
    return top_paths.groupBy("host").agg(array_join(sorted_paths, "\n").alias("paths"))


def extract_article(
    html: str | None, paths: Sequence[str] = ()
) -> tuple[str, str | None]:
    """Return a page's text and path, using the first match in ``paths`` or its best container."""
    layout = PageLayout(html or "")
    for path in paths:
        if containers := _find_elements_at_path(layout, path):
            return _get_container_text(layout, containers), path
    path = _find_best_path(layout)
    return (
        (_get_container_text(layout, _find_elements_at_path(layout, path)), path)
        if path
        else ("", None)
    )


def _host() -> Column:
    host = regexp_extract("url", r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1)
    return nullif(lower(host), lit(""))


def _vote_for_paths(chunk: pa.RecordBatch) -> Columns:
    paths = [
        _find_best_path(PageLayout(html or "")) for html in chunk["html"].to_pylist()
    ]
    return {"host": chunk["host"], "path": paths}


def _extract_chunk(chunk: pa.RecordBatch) -> Columns:
    pages_with_paths = zip(
        chunk["html"].to_pylist(), chunk["paths"].to_pylist(), strict=True
    )
    articles = [
        extract_article(html, paths.split("\n") if paths else ())
        for html, paths in pages_with_paths
    ]
    texts, paths = zip(*articles, strict=True)
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "text": texts,
        "path": paths,
    }


def _find_best_path(layout: PageLayout) -> str | None:
    """Return the path of the container with the most non-link text, discounted by nesting depth."""
    scores: dict[Element, float] = defaultdict(float)
    for element in reversed(layout.elements):
        scores[element] += element.chars - element.link_chars
        if element.parent and not element.role.furniture:
            decay = _SCORE_DECAY if element.role.tag in CONTAINER_TAGS else 1
            scores[element.parent] += decay * scores[element]

    best, best_score, weights = None, 0.0, {None: 1.0}
    for element in layout.elements:
        role = element.role
        parent_weight = weights[element.parent]
        weights[element] = parent_weight * (
            _BOILERPLATE_WEIGHT * role.may_wrap if role.furniture else 1
        )
        is_container = role.tag in CONTAINER_TAGS or element.parent is None
        if is_container and not role.furniture and (parent_weight == 1 or role.article):
            score = (
                scores[element]
                * parent_weight
                * (_ARTICLE_BONUS if role.article else 1)
            )
            if score > best_score:
                best, best_score = element, score

    steps = []
    while best:
        steps.append(best.role.step)
        best = best.parent
    return " ".join(reversed(steps)) or None


def _find_elements_at_path(layout: PageLayout, path: str) -> set[Element]:
    steps, matched_depths = path.split(" "), {None: 0}
    for element in layout.elements:
        depth = matched_depths.get(element.parent, len(steps))
        if depth < len(steps) and element.role.step == steps[depth]:
            matched_depths[element] = depth + 1
    return {element for element, depth in matched_depths.items() if depth == len(steps)}


def _get_container_text(layout: PageLayout, containers: set[Element]) -> str:
    chars = defaultdict(int)
    link_chars = defaultdict(int)
    for element in reversed(layout.elements):
        chars[element] += element.chars
        link_chars[element] += element.link_chars
        if not element.role.furniture:
            chars[element.parent] += chars[element]
            link_chars[element.parent] += link_chars[element]

    content_elements = set()
    for element in layout.elements:
        is_group = element.role.tag in CONTAINER_TAGS or element.role.tag in LIST_TAGS
        is_menu = is_group and link_chars[element] > _MENU_LINK_DENSITY * chars[element]
        is_content = (
            element.parent in content_elements
            and not is_menu
            and not element.role.furniture
        )
        if is_content or element in containers:
            content_elements.add(element)
    return " ".join(
        text for element, text in layout.blocks if element in content_elements
    )
