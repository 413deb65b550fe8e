"""Extract the main text of web pages by removing each site's template.

Each block element is hashed together with its subtree, and Spark counts the hashes per host.
Subtrees that appear on most of a host's pages form its template and are removed. Boilerplate
identified by markup (menus, ads, comments, etc.) is also removed, since it often varies by page.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, size, struct, when

from offblock.llm.columns import unique_column_name, url_host, utf8
from offblock.llm.html_page import Page
from offblock.llm.workers import apply_arrow_udf
from offblock.scratch import (
    broadcast_if_small,
    materialize_join_side,
    materialize,
    materialize_measuring,
)

# Sentinel digest that represents the whole page. Real digests are never negative.
_WHOLE_PAGE = -1
_SUBTREES_TYPE = pa.list_(pa.struct({"digest": pa.int64(), "in_article": pa.bool_()}))


@dataclass(frozen=True)
class TemplateThreshold:
    """Threshold for classifying a subtree as part of a site template.

    The subtree must appear on at least ``pages`` pages and more than ``share`` of its host's pages.
    """

    pages: int
    share: float

    def is_met(self, page_count: Column, host_pages: Column) -> Column:
        return (page_count >= self.pages) & (page_count > self.share * host_pages)


OUTSIDE_ARTICLE_THRESHOLD = TemplateThreshold(pages=3, share=0.5)
# Use a stricter threshold inside <article>, since several articles may quote the same passage.
INSIDE_ARTICLE_THRESHOLD = TemplateThreshold(pages=5, share=0.8)


def extract_text(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from the full ``html``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines in document order. ``templates_df`` defaults to
    ``detect_site_templates(pages_df)``.

    Null or empty HTML produces empty text. Malformed HTML of any length or depth is parsed on a
    best-effort basis. No template is applied if ``url`` is null or has no host. All rows are
    preserved, including duplicates, and empty input returns an empty DataFrame.
    """
    templates_df = (
        detect_site_templates(pages_df) if templates_df is None else templates_df
    )
    templates_df, num_digests = materialize_measuring(
        templates_df, "templates", F.sum(size("digests"))
    )

    def extract(htmls: pa.Array, template_digests: pa.Array) -> pa.Array:
        pairs = zip(_parse_pages(htmls), template_digests)
        return pa.array(
            [page.text(set(digests.as_py() or ())) for page, digests in pairs],
            pa.string(),
        )

    temp_col = unique_column_name(pages_df, "template")
    template = col(temp_col)
    lookup_df = broadcast_if_small(
        templates_df.select(struct("*").alias(temp_col)), num_digests or 0
    )
    return (
        pages_df.join(lookup_df, template.host == url_host("url"), "left")
        .withColumn(
            "text", apply_arrow_udf(extract, "string", utf8("html"), template.digests)
        )
        .drop(temp_col)
    )


def detect_site_templates(
    pages_df: DataFrame,
    outside_article: TemplateThreshold = OUTSIDE_ARTICLE_THRESHOLD,
    inside_article: TemplateThreshold = INSIDE_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return the template subtree ``digests`` for each ``host`` that has a template.

    Pages are deduplicated by content so that a frequently copied article is not mistaken for the
    template. The number of digests per host is bounded by its mean number of subtrees per page
    divided by the threshold's ``share``.
    """

    def list_subtrees(htmls: pa.Array) -> pa.Array:
        subtree_sets = (
            {tree[:2] for tree in page.subtrees} for page in _parse_pages(htmls)
        )
        rows = [
            [(_WHOLE_PAGE, False), *sorted(trees)] if trees else []
            for trees in subtree_sets
        ]
        return pa.array(rows, _SUBTREES_TYPE)

    result_type = "array<struct<digest: long, in_article: boolean>>"
    digest = col("digest")
    count = col("count")
    host_pages = col("host_pages")
    frequent_df = materialize(
        pages_df.select(url_host("url").alias("host"), "html")
        .where(col("host") != "")
        .select(
            "host",
            apply_arrow_udf(list_subtrees, result_type, utf8("html")).alias("subtrees"),
        )
        .distinct()
        .select("host", inline("subtrees"))
        .groupBy("host", "digest", "in_article")
        .count()
        .where(count >= min(outside_article.pages, inside_article.pages)),
        "subtrees",
    )
    hosts_df = frequent_df.where(digest == _WHOLE_PAGE).select(
        "host", count.alias("host_pages")
    )
    is_template = when(
        col("in_article"), inside_article.is_met(count, host_pages)
    ).otherwise(outside_article.is_met(count, host_pages))
    return (
        frequent_df.join(materialize_join_side(hosts_df, "hosts"), "host")
        .where((digest != _WHOLE_PAGE) & is_template)
        .groupBy("host")
        .agg(collect_list(digest).alias("digests"))
    )


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return (
        Page(html.decode("utf-8-sig", errors="replace")) for html in htmls.to_pylist()
    )
