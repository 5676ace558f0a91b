"""Extract the main text of web pages using templates learned per host.

On a single page a long teaser can outscore a short article, but pages from the same host share a
template. Each page therefore votes for the tag-and-class path of its highest-scoring container,
Spark aggregates the votes per host, and each page is re-extracted using its host's top paths.
Elements in those containers whose text repeats across articles are removed as boilerplate notices.

Only hashes are shuffled, after partial aggregation, so a host can have any number of pages.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwarden.llm.arrays import RollingHash, interval_mask
from clickwarden.llm.batches import make_text_udf
from clickwarden.llm.corpus import read_table
from clickwarden.llm.page_outline import Element, Outline, parse_outline
from clickwarden.session import materialize, repartition_small_scan

# Notices per host are unbounded, so cap the broadcast size. This many hashes take tens of MB.
MAX_BROADCAST_HASHES = 1_000_000

_VOTES_TYPE = pa.list_(
    pa.struct([("path", pa.int64()), ("article", pa.int64()), ("wording", pa.int64())])
)


@dataclass(frozen=True)
class ConsensusConfig:
    """Minimum vote count and share of a host's pages needed to accept an article path or notice."""

    min_pages: int = 3
    article_share: float = 0.2
    notice_share: float = 0.5


def _best_container(outline: Outline) -> Element | None:
    """Return the container with the most prose, preferring the inner or earlier one on ties."""
    containers = [element for element in outline.containers() if element.score > 0]
    return max(containers, key=lambda element: element.score, default=None)


def _block_bounds(elements: Sequence[Element]) -> np.ndarray:
    return (
        np.array([(element.first, element.last) for element in elements], int)
        .reshape(-1, 2)
        .T
    )


def _hash_element_texts(
    elements: Sequence[Element], outline: Outline
) -> list[tuple[int, int]]:
    """Return a (path, text hash) pair for each element."""
    hashes = np.array(
        [xxh3_64_intdigest(block.encode()) for block in outline.blocks], np.uint64
    )
    text_hashes = (
        RollingHash(hashes).between(*_block_bounds(elements)).view(np.int64).tolist()
    )
    return [
        (element.path, text_hash) for element, text_hash in zip(elements, text_hashes)
    ]


def _extract_template_votes(html: str) -> list[tuple[int, int, int | None]]:
    """Return a page's votes as (path, article hash, text hash) tuples.

    The first vote is for the best container and has no text hash. The rest are deduplicated votes
    for its descendants that have a class attribute.
    """
    outline = parse_outline(html)
    best = _best_container(outline)
    if best is None:
        return []
    descendants = [
        element
        for element in outline.elements
        if element.has_class
        and best.first <= element.first < element.last <= best.last
        and element.last - element.first < best.last - best.first
    ]
    (_, article_hash), *pairs = _hash_element_texts([best, *descendants], outline)
    return [
        (path, article_hash, text_hash)
        for path, text_hash in [(best.path, None), *set(pairs)]
    ]


def _block_mask(elements: Sequence[Element], outline: Outline) -> np.ndarray:
    return interval_mask(*_block_bounds(elements), len(outline.blocks))


def _extract_article(
    html: str, paths: Sequence[int], notices: Collection[tuple[int, int]]
) -> str:
    outline = parse_outline(html)
    containers = outline.containers()
    matches = (
        [element for element in containers if element.path == path] for path in paths
    )
    selected = next(filter(None, matches), None) or list(
        filter(None, [_best_container(outline)])
    )
    pairs = _hash_element_texts(outline.elements, outline) if notices else []
    boilerplate = [
        element for element, pair in zip(outline.elements, pairs) if pair in notices
    ]
    content_mask = _block_mask(selected, outline) & ~_block_mask(boilerplate, outline)
    return "\n".join(compress(outline.blocks, content_mask))


def _host_hash() -> Column:
    """Return a hash of the URL's hostname, or null if it has none."""
    hostname = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)", 1
    )
    return F.when(hostname != "", F.xxhash64(F.lower(hostname)))


def learn_host_templates(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return each ``host`` with its ``articles`` paths, by descending votes, and its ``notices``.

    A notice is keyed by both ``path`` and ``wording`` (its text hash), so different text at the
    same path is not treated as boilerplate.
    """
    votes_udf = make_text_udf(
        lambda htmls: pa.array(
            [_extract_template_votes(html) for html in htmls.to_pylist()], _VOTES_TYPE
        ),
        "array<struct<path: long, article: long, wording: long>>",
    )
    is_article = F.col("wording").isNull()
    vote_share = F.col("votes") / F.col("pages")
    vote_counts = materialize(
        pages.select(_host_hash().alias("host"), "html")
        .filter(F.col("host").isNotNull())
        .select("host", F.inline(votes_udf("html")))
        .groupBy("host", "path", "wording")
        .agg(
            F.count("*").alias("votes"),
            (F.min("article") < F.max("article")).alias("articles_vary"),
        )
        .filter(is_article | (F.col("votes") >= config.min_pages))
    )
    page_counts = (
        vote_counts.filter(is_article)
        .groupBy("host")
        .agg(F.sum("votes").alias("pages"))
    )
    meets_threshold = vote_share >= F.when(is_article, config.article_share).otherwise(
        config.notice_share
    )
    ranked_path = F.struct((-F.col("votes")).alias("rank"), "path")
    return (
        vote_counts.filter(
            F.col("articles_vary") & (F.col("votes") >= config.min_pages)
        )
        .join(page_counts, "host")
        .filter(meets_threshold)
        .groupBy("host")
        .agg(
            F.array_sort(F.collect_list(F.when(is_article, ranked_path)))["path"].alias(
                "articles"
            ),
            F.collect_list(F.when(~is_article, F.struct("path", "wording"))).alias(
                "notices"
            ),
        )
    )


def extract_main_text(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Add or replace a ``text`` column with each page's article. Requires ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page with no host or no matching template path falls back to its own best
    container. Null, empty and boilerplate-only pages produce an empty string.
    """

    def extract_batch(
        htmls: pa.Array, article_paths: pa.Array, notices: pa.Array
    ) -> pa.Array:
        pairs = (
            {(n["path"], n["wording"]) for n in row or ()}
            for row in notices.to_pylist()
        )
        rows = zip(htmls.to_pylist(), article_paths.to_pylist(), pairs)
        texts = [
            _extract_article(html, paths or (), excluded)
            for html, paths, excluded in rows
        ]
        return pa.array(texts, pa.string())

    templates = materialize(learn_host_templates(pages, config))
    num_hashes = (
        templates.agg(F.sum(1 + F.size("articles") + 2 * F.size("notices"))).first()[0]
        or 0
    )
    templates = templates.hint(
        "broadcast" if num_hashes <= MAX_BROADCAST_HASHES else "merge"
    )
    text = make_text_udf(extract_batch, "string")("page.html", "articles", "notices")
    return (
        pages.select(F.struct("*").alias("page"), _host_hash().alias("host"))
        .join(templates, "host", "left")
        .select(F.col("page").withField("text", text).alias("page"))
        .select("page.*")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the ``pages`` table."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"), by="page_id")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)
