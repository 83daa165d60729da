"""Remove lines repeated across many of a host's pages, using only DataFrame functions.

Lines are counted by host and 64-bit hash to avoid skew from large hosts. Each host's boilerplate
hashes are then joined to its pages as a small array, so pages need not be exploded and regrouped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.llm.html_text import extract_host
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import materialize

_TRIMMED_LINE = r"\S(?:[^\n]*\S)?"


def drop_boilerplate(
    pages: DataFrame, ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove per-host boilerplate from pages with ``page_id``, ``url`` and ``text`` columns.

    Adds ``host``, ``n_lines`` and ``n_dropped``. A line is boilerplate if it appears on strictly
    more than ``ratio`` of a host's pages and on at least ``min_pages`` of them. Lines are trimmed
    for both comparison and output, and blank lines are dropped. Each line is counted at most
    once per page.

    Pages are neither deduplicated nor truncated. A null text counts as a page with no lines and
    stays null. Pages without a parseable host keep all their lines. Null ids pass through, other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1")
    lines = F.regexp_extract_all("text", F.lit(_TRIMMED_LINE), 0).alias("lines")
    host = extract_host("url").alias("host")
    page_lines = materialize(pages.select("page_id", "url", host, lines), "lines")
    hashes_by_host = materialize(
        _find_boilerplate_hashes(page_lines, ratio, min_pages), "boilerplate"
    )

    boilerplate = F.coalesce("boilerplate", F.array().cast("array<long>"))
    content = F.filter(
        "lines", lambda line: ~F.array_contains(boilerplate, F.xxhash64(line))
    )
    cleaned = lookup_join(page_lines, hashes_by_host, ["host"], "left").withColumn(
        "kept", content
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
    )
    return cleaned.select(
        "page_id",
        "url",
        "host",
        F.array_join("kept", "\n").alias("text"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - n_kept).cast("long").alias("n_dropped"),
    )


def _find_boilerplate_hashes(
    page_lines: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Collect each host's boilerplate line hashes into a ``boilerplate`` array.

    Each hash appears on more than ``ratio`` of the host's pages, so the array size is bounded by
    the mean lines per page divided by ``ratio``, regardless of page count.
    """
    pages = page_lines.filter(F.col("host").isNotNull())
    totals = materialize(
        pages.groupBy("host").agg(F.count("*").alias("host_pages")), "hosts"
    )
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counts = (
        pages.select("host", F.explode(hashes).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    repeated = counts.filter(F.col("count") >= min_pages)
    with_totals = lookup_join(repeated, totals, ["host"], skewed_like=pages)
    frequent = with_totals.filter(F.col("count") / F.col("host_pages") > ratio)
    return frequent.groupBy("host").agg(F.collect_list("line").alias("boilerplate"))
