"""Main-text extraction using content paths learned per host.

Single-page heuristics can pick the wrong container, for example a comment thread that is longer than the article. A
host builds its pages from a few templates, so each page votes for the path of its best container, and a second pass
extracts the text of all pages at the top-voted paths.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.llm.batches import extend
from layerwatch.llm.columns import (
    stashed_column_names,
    stash_columns,
    restore_columns,
    url_host,
    utf8_bytes,
)
from layerwatch.llm.page_outline import PageOutline
from layerwatch.operators.partitioning import (
    broadcast_if_small,
    prepare_for_skewed_join,
)
from layerwatch.sources.storage import materialise

# Each host's row holds only a few hashes, so this many rows are safe to broadcast.
_MAX_BROADCAST_HOSTS = 100_000


def learn_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return, per hashed ``host``, the hashed ``paths`` that reach ``min_share`` and ``min_votes``, most votes first.

    Pages without a host or without text do not vote. Ties are broken by path hash.
    """

    def find_best_paths(html_batch: pa.Array) -> list:
        return [
            [
                PageOutline(html.decode(errors="replace")).best_path()
                for html in html_batch.to_pylist()
            ]
        ]

    host_pages = pages.filter(url_host("url").isNotNull()).select(
        F.xxhash64(url_host("url")).alias("host"), "html"
    )
    page_paths = extend(
        host_pages, [utf8_bytes("html")], find_best_paths, "path bigint", keep=["host"]
    ).dropna()
    vote_counts = materialise(
        page_paths.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    top_paths = vote_counts.filter(F.col("votes") >= min_votes).join(
        prepare_for_skewed_join(host_totals), "host"
    )
    top_paths = top_paths.filter(F.col("votes") >= min_share * F.col("turnout"))
    ranked = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return materialise(top_paths.groupBy("host").agg(ranked["path"].alias("paths")))


def with_main_text(
    pages: DataFrame, content_paths: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, retaining all input columns or only those in ``keep``.

    Uses the first content path (see :func:`learn_content_paths`) of the ``url``'s host that has text on the page. If
    the page contains such paths but none has text, the result is empty. A page with no matching path, or no host,
    falls back to its own best container, with ties going to the first. Blocks are joined by newlines, with character
    references decoded and whitespace collapsed. Null and empty pages give an empty string. Duplicate rows are kept.
    """

    def extract_batch(html_batch: pa.Array, paths_batch: pa.Array) -> list:
        pairs = zip(html_batch.to_pylist(), paths_batch.to_pylist())
        return [
            [
                extract_main_text(html.decode(errors="replace"), paths or ())
                for html, paths in pairs
            ]
        ]

    passthrough_df = pages if keep is None else pages.select(*keep)
    host_pages = stash_columns(
        pages, keep, host=F.xxhash64(url_host("url")), source=utf8_bytes("html")
    )
    joined = host_pages.join(
        broadcast_if_small(content_paths, _MAX_BROADCAST_HOSTS), "host", "left"
    )
    texts = extend(
        joined,
        [F.col("source"), F.col("paths")],
        extract_batch,
        "text string",
        stashed_column_names(passthrough_df),
    )
    return restore_columns(texts, passthrough_df, ["text"])


def extract_main_text(html: str, content_paths: Sequence[int] = ()) -> str:
    """Extract the main text of one page, given the content paths of its host."""
    outline = PageOutline(html)
    page_paths = {container.path for container in outline.containers}
    candidate_paths = [path for path in content_paths if path in page_paths] or [
        outline.best_path()
    ]
    return next(filter(None, map(outline.text_at, candidate_paths)), "")
