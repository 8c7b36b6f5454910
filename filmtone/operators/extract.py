"""Review extraction from stored crawl pages.

Each stored page is one row with its HTML.  Extraction is a narrow projection
(regular expressions evaluated in the JVM), done *before* any shuffle, so the
shuffles that pick the latest fetch of a page or join reachable pages move
small extracted arrays rather than raw HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmtone.functions import text as T
from filmtone.session import ensure_checkpoint_dir

# Patterns of the stored pages, in Java regex syntax (all case-sensitive):
# a movie link on a listing page; a numbered pagination link; one review block
# (group 1 the header inside <div>, group 2 the first paragraph after it); the
# title in a header; the star rating of the header's image (the tag may not
# break the line before alt).
LISTING_LINK = '<a href="/title/([^/]+)/">[^<]+</a>'
PAGINATION_LINK = '<a title="\\d+" href="reviews\\?start=(\\d+)">\\[\\d+\\]</a>'
REVIEW_BLOCK = ("<hr[^>]+>[\\w\\W]*?<div>([\\w\\W]*?)</div>[\\w\\W]*?"
                "<p>([\\w\\W]*?)</p>")
TITLE = "<h2>([^<]+)</h2>"
RATING = '<img[^\\n]*?alt="(\\d+)/10"'

#: Review page address; ``#id`` and ``#offset`` are filled per page.
REVIEW_URL_TEMPLATE = "http://www.filmreviews.example/title/#id/reviews?start=#offset"


def successful(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and HTML present."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def latest(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest (fetched_at, page_id).

    ``max_by`` is an aggregate, so it combines map-side and never sorts a
    group; a page fetched many times costs one buffer per task.
    """
    order = F.struct("fetched_at", "page_id")
    winner = F.max_by(F.struct(*value_cols, "fetched_at", "page_id"), order)
    return (df.groupBy(*key_cols).agg(winner.alias("_w"))
            .select(*key_cols, *[F.col(f"_w.{c}").alias(c)
                                 for c in dict.fromkeys([*value_cols, "fetched_at", "page_id"])
                                 if c not in key_cols]))


def page_url(item_id: Column, page_offset: Column,
             template: str = REVIEW_URL_TEMPLATE) -> Column:
    """Fill ``#id`` then ``#offset`` in the template, every occurrence, verbatim."""
    with_id = F.replace(F.lit(template), F.lit("#id"), item_id)
    return F.replace(with_id, F.lit("#offset"), page_offset.cast("string"))


def listing_links(listing_pages: DataFrame) -> DataFrame:
    """(page_id, url, pos, item_id) for every movie link, in page order."""
    ids = F.regexp_extract_all(F.col("html"), F.lit(LISTING_LINK), 1)
    return (successful(listing_pages)
            .select("page_id", "url", F.posexplode(ids).alias("pos", "item_id"))
            .withColumn("pos", F.col("pos").cast("int")))


def pagination_links(html: Column) -> Column:
    """Distinct linked offsets of a review page, as integers."""
    found = F.regexp_extract_all(html, F.lit(PAGINATION_LINK), 1)
    return F.array_distinct(F.transform(found, lambda o: o.try_cast("int")))


def page_offsets(review_pages: DataFrame) -> DataFrame:
    """Edges (item_id, page_offset, next_offset) of each page's latest good fetch."""
    links = (successful(review_pages)
             .select("item_id", "page_offset", "fetched_at", "page_id",
                     pagination_links(F.col("html")).alias("links")))
    chosen = latest(links, ["item_id", "page_offset"], ["links"])
    return (chosen.select("item_id", "page_offset", F.explode("links").alias("next_offset"))
            .filter(F.col("next_offset").isNotNull())
            .distinct())


#: Links that a walk follows before it writes down what it has reached.
STEPS_PER_ROUND = 8


def _follow_links(pages: DataFrame, links: DataFrame, step: int) -> DataFrame:
    """``pages`` (item_id, page_offset, step) and what those of ``step`` link to, each with its lowest step."""
    found = F.transform("links", lambda offset: F.struct(offset.alias("page_offset"), F.lit(step + 1).alias("step")))
    here = F.array(F.struct("page_offset", "step"))
    return (pages.join(links, ["item_id", "page_offset"], "left")
            .select("item_id", F.explode(F.when((F.col("step") == step) & F.col("links").isNotNull(), F.concat(here, found))
                                         .otherwise(here)).alias("_p"))
            .groupBy("item_id", F.col("_p.page_offset").alias("page_offset")).agg(F.min("_p.step").alias("step")))


def reachable_offsets(movies: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first closure from offset 0 per movie: (item_id, page_offset, depth).

    Each round follows several links from the frontier and drops offsets
    already reached (anti join); rounds stop when no page is as far away as a
    round goes.  Only what a round adds is checkpointed, which keeps plans short
    and makes a lost executor recompute one round, not the whole walk.
    """
    ensure_checkpoint_dir(movies.sparkSession)
    key = ["item_id", "page_offset"]
    links = edges.groupBy(*key).agg(F.collect_set("next_offset").alias("links")).checkpoint(eager=True)
    reached = movies.select("item_id").distinct().select("item_id", F.lit(0).alias("page_offset"),
                                                         F.lit(0).alias("depth")).checkpoint(eager=True)
    frontier, depth = reached, 0
    while not frontier.isEmpty():
        pages = frontier.select(*key, F.lit(0).alias("step"))
        for step in range(STEPS_PER_ROUND):
            pages = _follow_links(pages, links, step)
        added = (pages.join(reached.select(*key), key, "left_anti")
                 .select(*key, (F.col("step") + depth).alias("depth")).checkpoint(eager=True))
        depth += STEPS_PER_ROUND
        reached, frontier = reached.unionByName(added), added.where(F.col("depth") == depth)
    return reached


def review_blocks(html: Column) -> Column:
    """Array of (header, body_html) structs, one per review block, in page order."""
    headers = F.regexp_extract_all(html, F.lit(REVIEW_BLOCK), 1)
    bodies = F.regexp_extract_all(html, F.lit(REVIEW_BLOCK), 2)
    return F.arrays_zip(headers.alias("header"), bodies.alias("body_html"))


def title_html(header: Column) -> Column:
    return F.regexp_extract(header, TITLE, 1)


def rating(header: Column) -> Column:
    """Star rating of the header, or -1 when there is none."""
    found = F.regexp_extract(header, RATING, 1)
    return F.coalesce(F.when(found != "", found.try_cast("int")), F.lit(-1))


def rating_class(stars: Column) -> Column:
    """0 unrated (-1), 1 bad (<= 3), 2 moderate (4 to 7), 3 good (> 7)."""
    return (F.when(stars == -1, F.lit(0))
            .when(stars <= 3, F.lit(1))
            .when(stars <= 7, F.lit(2))
            .otherwise(F.lit(3)))


def exploded_blocks(pages: DataFrame, keep_cols: list[str]) -> DataFrame:
    """One row per review block: kept columns, pos, header and body_html."""
    return (pages.select(*keep_cols, F.posexplode(review_blocks(F.col("html")))
                         .alias("pos", "_b"))
            .select(*keep_cols, F.col("pos").cast("int").alias("pos"),
                    F.col("_b.header").alias("header"),
                    F.col("_b.body_html").alias("body_html")))


def review_fields(blocks: DataFrame) -> DataFrame:
    """Add title, rating, label and body: the review as the corpus stores it."""
    stars = rating(F.col("header"))
    return (blocks.withColumn("rating", stars)
            .withColumn("label", rating_class(stars))
            .withColumn("title", T.clean_markup(title_html(F.col("header"))))
            .withColumn("body", T.clean_markup(F.col("body_html"))))
