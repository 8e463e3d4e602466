"""Extract the main text of web pages by removing template content repeated across a host."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.columns import (
    rowwise_arrow_udf,
    sliced_arrow_udf,
    unique_column_name,
    whole_text,
)
from tabwright.llm.html_layout import PageLayout
from tabwright.operators.joins import join_lookup
from tabwright.workspace import materialize, scratch_scope

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's pages for a template subtree."""

    pages: int
    share: float

    def holds(self, count: Column, host_pages: Column) -> Column:
        """Return whether ``count`` out of ``host_pages`` pages meets the threshold."""
        return (count >= self.pages) & (count >= host_pages * self.share)


AROUND_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.01)
# Articles quote and copy each other, so inside an article only site-wide content counts as template.
INSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.6)


def extract_host(url_col: str) -> Column:
    """Return the URL's lower-cased host, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url_col), _HOST_PATTERN, 1), F.lit(""))


def find_site_templates(
    pages: DataFrame,
    around_threshold: RecurrenceThreshold = AROUND_ARTICLE_THRESHOLD,
    inside_threshold: RecurrenceThreshold = INSIDE_ARTICLE_THRESHOLD,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the digests of the ``frequent`` and ``constant`` subtrees for each ``host``.

    These meet ``around_threshold`` and ``inside_threshold`` respectively. All pages are used, but
    are deduplicated by host and article so that duplicate rows and mirrors do not turn an article
    into a template. Counts are aggregated map-side, and each digest list is bounded by the host's
    mean number of subtrees per page divided by the threshold's ``share``.
    """

    def hash_page(html: str) -> tuple[int, list[int]]:
        layout = PageLayout(html)
        return layout.core.digest, layout.subtrees()

    digests_col = rowwise_arrow_udf(hash_page, "article long, subtrees array<long>")(
        whole_text(html_col)
    )
    page_digests = pages.select(
        extract_host(url_col).alias("host"), F.inline(F.array(digests_col))
    )
    deduped = page_digests.groupBy("host", "article").agg(
        F.min("subtrees").alias("subtrees")
    )
    with scratch_scope() as persist_result:
        deduped = materialize(
            deduped.filter(F.col("host").isNotNull()), "page-outlines"
        )
        page_counts = deduped.groupBy("host").agg(F.count("*").alias("pages"))
        subtrees = deduped.select("host", F.explode("subtrees").alias("subtree"))
        subtree_counts = subtrees.groupBy("host", "subtree").count()
        subtree_counts = subtree_counts.filter(
            F.col("count") >= min(around_threshold.pages, inside_threshold.pages)
        )
        frequent, constant = (
            F.collect_list(
                F.when(
                    threshold.holds(F.col("count"), F.col("pages")), F.col("subtree")
                )
            )
            for threshold in (around_threshold, inside_threshold)
        )
        by_host = join_lookup(subtree_counts, page_counts, "host").groupBy("host")
        templates = by_host.agg(frequent.alias("frequent"), constant.alias("constant"))
        return persist_result(templates, "templates")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's blocks, one per line, excluding its host's template.

    Ads and reader comments vary between pages, and small hosts have too few pages to detect a
    template, so elements marked up as boilerplate are also removed, as is everything outside an
    explicit article element. Character references are decoded and whitespace within a block is
    collapsed. A null or empty page yields ``""``, and a page without a host has no template. By
    default, templates are learned from ``pages`` with :func:`find_site_templates`.
    """
    if templates is None:
        templates = find_site_templates(pages, url_col=url_col, html_col=html_col)
    temp_cols = [
        unique_column_name(pages, name) for name in ("host", "frequent", "constant")
    ]
    lookup = templates.select("host", "frequent", "constant").toDF(*temp_cols)
    # Above the broadcast threshold, pages are shuffled and AQE splits the skewed host partitions.
    joined = pages.withColumn(temp_cols[0], extract_host(url_col)).join(
        lookup, temp_cols[0], "left"
    )
    text = sliced_arrow_udf(_extract_text_batch, "string")(
        whole_text(html_col), *temp_cols
    )
    return joined.withColumn("text", text).drop(*temp_cols)


def _extract_text_batch(
    htmls: pa.Array, hosts: pa.Array, *templates: pa.Array
) -> list[str]:
    hosts = hosts.to_pylist()
    row_by_host = {host: row for row, host in enumerate(hosts)}
    templates_by_host = {
        h: [set(digests[row].as_py() or ()) for digests in templates]
        for h, row in row_by_host.items()
    }
    return [
        PageLayout(html).text(*templates_by_host[host])
        for html, host in zip(htmls.to_pylist(), hosts)
    ]
