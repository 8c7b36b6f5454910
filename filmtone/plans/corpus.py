"""Jobs that turn stored listing and review pages into the review corpus.

Pages are fetched and stored by a separate collector; here every page is
already stored, so each crawl step becomes a join or an aggregate over the stored
pages: listing links give the movies, pagination links give a graph walked
breadth-first, and the latest successful fetch of each reachable page yields
its reviews.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.operators import extract as X
from filmtone.operators import page_store
from filmtone.operators.numbering import number_blocks
from filmtone.session import run_dir, stored
from filmtone.sources.tables import read_table
from filmtone.sources.text_output import read_lines, write_lines

PAGE_KEY = ["item_id", "page_offset"]


def _listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_pages").select(
        "page_id", "url", "fetched_at", "status", "html")


def _review_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_pages").select(
        "page_id", "item_id", "page_offset", "url", "fetched_at", "status", "html")


def listing_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.listing_links(_listing_pages(spark, base_dir)).select(
        "page_id", "url", "pos", "item_id")


def listing_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies listed more than once, counting each listing url's latest good copy."""
    pages = X.latest(X.successful(_listing_pages(spark, base_dir)), ["url"], ["html", "status"])
    links = X.listing_links(pages)
    return (links.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_listed"), F.count_distinct("url").alias("n_urls"))
            .filter(F.col("n_listed") > 1))


def page_urls(spark: SparkSession, base_dir: str,
              template: str = X.REVIEW_URL_TEMPLATE) -> DataFrame:
    pages = _review_pages(spark, base_dir)
    built = X.page_url(F.col("item_id"), F.col("page_offset"), template)
    return (pages.select(*PAGE_KEY, "url", built.alias("built_url"))
            .groupBy(*PAGE_KEY)
            .agg(F.first("built_url").alias("built_url"),
                 F.bool_and(F.col("url") == F.col("built_url")).alias("matches")))


def page_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.page_offsets(_review_pages(spark, base_dir))


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.listing_links(_listing_pages(spark, base_dir)).select("item_id").distinct()


def _reachable(spark: SparkSession, base_dir: str, review_pages: DataFrame | None = None
               ) -> DataFrame:
    pages = review_pages if review_pages is not None else _review_pages(spark, base_dir)
    return X.reachable_offsets(_movies(spark, base_dir), X.page_offsets(pages))


def reachable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _review_pages(spark, base_dir)
    held = pages.select(*PAGE_KEY).distinct().withColumn("stored", F.lit(True))
    return (_reachable(spark, base_dir, pages).join(held, PAGE_KEY, "left")
            .select(*PAGE_KEY, F.col("depth").cast("int").alias("depth"),
                    F.coalesce("stored", F.lit(False)).alias("stored")))


def latest_page_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _review_pages(spark, base_dir)
    counts = pages.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"))
    chosen = X.latest(X.successful(pages), ["url"], PAGE_KEY)
    return (chosen.join(counts, "url")
            .select("url", "page_id", *PAGE_KEY, "fetched_at", "n_fetches"))


def missing_pages(spark: SparkSession, base_dir: str,
                  template: str = X.REVIEW_URL_TEMPLATE) -> DataFrame:
    """Reachable pages without a successful stored fetch, to fetch again."""
    pages = _review_pages(spark, base_dir)
    good = X.successful(pages).select(*PAGE_KEY).distinct()
    last = X.latest(pages, PAGE_KEY, ["status"]).select(*PAGE_KEY, F.col("status")
                                                        .alias("last_status"))
    return (_reachable(spark, base_dir, pages).join(good, PAGE_KEY, "left_anti")
            .join(last, PAGE_KEY, "left")
            .select(*PAGE_KEY, X.page_url(F.col("item_id"), F.col("page_offset"), template)
                    .alias("url"), F.col("depth").cast("int").alias("depth"), "last_status"))


def orphan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored pages that no walk from offset 0 reaches, or of movies not listed."""
    pages = _review_pages(spark, base_dir)
    held = pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("n_fetches"))
    listed = _movies(spark, base_dir).withColumn("_listed", F.lit(True))
    return (held.join(_reachable(spark, base_dir, pages).select(*PAGE_KEY), PAGE_KEY,
                        "left_anti")
            .join(listed, "item_id", "left")
            .select(*PAGE_KEY, F.when(F.col("_listed"), F.lit("unlinked"))
                    .otherwise(F.lit("unlisted")).alias("reason"), "n_fetches"))


def page_fetch_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored pages that cannot yield data: failed, no reviews, or no movie links."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    review = _review_pages(spark, base_dir).select(
        F.lit("review").alias("kind"), "page_id", "url", "status",
        F.when(~ok, F.lit("failed"))
        .when(~F.col("html").rlike(X.REVIEW_BLOCK), F.lit("no_reviews")).alias("issue"))
    listing = _listing_pages(spark, base_dir).select(
        F.lit("listing").alias("kind"), "page_id", "url", "status",
        F.when(~ok, F.lit("failed"))
        .when(~F.col("html").rlike(X.LISTING_LINK), F.lit("no_links")).alias("issue"))
    return review.unionByName(listing).filter(F.col("issue").isNotNull())


def review_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = X.successful(_review_pages(spark, base_dir))
    return X.exploded_blocks(pages, ["page_id"])


def review_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    blocks = review_blocks(spark, base_dir)
    return blocks.select("page_id", "pos", X.title_html(F.col("header")).alias("title_html"),
                         X.rating(F.col("header")).alias("rating"))


def rating_class(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = review_fields(spark, base_dir)
    return fields.select("page_id", "pos", "rating", X.rating_class(F.col("rating"))
                         .alias("label"))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = X.review_fields(review_blocks(spark, base_dir))
    return fields.select("page_id", "pos", "title", "body")


def _latest_page_blocks(pages: DataFrame, key_cols: list[str]) -> DataFrame:
    """Blocks of each key's latest successful fetch: extraction first, then the pick."""
    extracted = (X.successful(pages)
                 .select(*dict.fromkeys([*key_cols, *PAGE_KEY, "url", "fetched_at", "page_id"]),
                         X.review_blocks(F.col("html")).alias("blocks")))
    values = [c for c in dict.fromkeys([*PAGE_KEY, "url", "blocks"]) if c not in key_cols]
    return X.latest(extracted, key_cols, values)


def _reviews_of(chosen: DataFrame, keep: list[str]) -> DataFrame:
    blocks = (chosen.select(*keep, F.posexplode("blocks").alias("pos", "_b"))
              .select(*keep, F.col("pos").cast("int").alias("pos"),
                      F.col("_b.header").alias("header"),
                      F.col("_b.body_html").alias("body_html")))
    return X.review_fields(blocks)


def _corpus_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """(item_id, page_offset, page_id, n_reviews): the latest good fetch of every reachable page."""
    pages = _review_pages(spark, base_dir)
    counted = X.successful(pages).select(*PAGE_KEY, "fetched_at", "page_id",
                                         F.regexp_count("html", F.lit(X.REVIEW_BLOCK)).alias("n_reviews"))
    return (X.latest(counted, PAGE_KEY, ["n_reviews"])
            .join(_reachable(spark, base_dir, pages).select(*PAGE_KEY), PAGE_KEY)
            .select(*PAGE_KEY, "page_id", "n_reviews"))


def _numbered_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages of the corpus with ``first_id``, the id of their first review."""
    return number_blocks(_corpus_pages(spark, base_dir), PAGE_KEY, "n_reviews", "first_id")


def corpus_reviews(spark: SparkSession, base_dir: str, chosen: DataFrame | None = None) -> DataFrame:
    """Reviews of the ``chosen`` pages, by default of the latest good fetch of every reachable page."""
    chosen = _corpus_pages(spark, base_dir) if chosen is None else chosen
    pages = _review_pages(spark, base_dir).join(chosen.drop(*PAGE_KEY), "page_id")
    kept = [*PAGE_KEY, "url", "page_id", "fetched_at", *(c for c in chosen.columns if c == "first_id")]
    return X.review_fields(X.exploded_blocks(pages, kept))


def review_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews numbered in the order of movie, page and place, from the number of reviews on each page alone."""
    pages = _numbered_pages(spark, base_dir).where("n_reviews > 0")
    return (pages.select(*PAGE_KEY, "first_id", F.explode(F.sequence(F.lit(0), F.col("n_reviews") - 1)).alias("pos"))
            .select(*PAGE_KEY, "pos", (F.col("first_id") + F.col("pos")).alias("review_id")))


def build_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numbered review corpus, in the seven fields of the review file."""
    reviews = corpus_reviews(spark, base_dir, _numbered_pages(spark, base_dir))
    return reviews.select((F.col("first_id") + F.col("pos")).alias("review_id"), "item_id", "url", "rating", "label",
                          "title", "body")


def corpus_build(spark: SparkSession, base_dir: str, folder: str | None = None, when: dt.datetime | None = None
                 ) -> DataFrame:
    """Build the review corpus and write it as the review file of the run's time ``when`` into ``folder``."""
    corpus = stored(build_corpus(spark, base_dir), "corpus")
    write_review_file(review_lines_of(corpus), folder or run_dir(spark, "review_file"), when)
    return corpus


def extraction_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie, counts of reviews whose fields fell back to defaults or look odd."""
    chosen = _latest_page_blocks(_review_pages(spark, base_dir), ["url"])
    reviews = _reviews_of(chosen, ["item_id"])
    return reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("title") == "", True)).alias("empty_title"),
        F.count(F.when(F.col("rating") == -1, True)).alias("unrated"),
        F.count(F.when((F.col("rating") == 0) | (F.col("rating") > 10), True))
        .alias("out_of_range"),
        F.count(F.when(F.rtrim(F.col("body")) == "", True)).alias("empty_body"),
        F.count(F.when(F.col("title").contains(";"), True)).alias("semicolon_title"))


# -- the review file -------------------------------------------------------------------------

def review_lines_of(corpus: DataFrame) -> DataFrame:
    """Render corpus rows as review-file lines: ``id;"item";"url";rating;label;"title";"body"``."""
    line = F.format_string('%d;"%s";"%s";%d;%d;"%s";"%s"', F.col("review_id"),
                           F.col("item_id"), F.col("url"), F.col("rating"), F.col("label"),
                           F.col("title"), F.col("body"))
    return corpus.select((F.col("review_id") + 1).cast("bigint").alias("line_no"),
                         line.alias("line"))


def review_sink(spark: SparkSession, base_dir: str, folder: str | None = None, when: dt.datetime | None = None
                ) -> DataFrame:
    """Write the review file of the corpus; returns its lines as they were written."""
    corpus = stored(build_corpus(spark, base_dir), "corpus")
    path = write_review_file(review_lines_of(corpus), folder or run_dir(spark, "review_file"), when)
    lines = read_lines(spark, path)
    return lines.select((F.substring_index("line", ";", 1).cast("bigint") + 1).alias("line_no"), "line")


def review_file_name(when: dt.datetime | None = None) -> str:
    """``reviews-yyyyMMdd-HHmm.csv`` for the run's time."""
    stamp = (when or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d-%H%M")
    return f"reviews-{stamp}.csv"


def write_review_file(lines: DataFrame, folder: str, when: dt.datetime | None = None) -> str:
    """Write lines in ``line_no`` order as the review file of the run's time; returns its path.

    A run that may have to be repeated passes ``when``, so that its reruns mean the same file.
    """
    return write_lines(lines, "line_no", f"{folder.rstrip('/')}/{review_file_name(when)}")


# -- incremental corpus ----------------------------------------------------------------------

MERGE_SCHEMA = ("url string, pos int, item_id string, page_offset int, rating int, label int, title string, "
                "body string, fetched_at timestamp")
MERGE_COLUMNS = [column.split()[0] for column in MERGE_SCHEMA.split(", ")]


def page_reviews(review_pages: DataFrame) -> DataFrame:
    """Reviews of each url's latest successful fetch in ``review_pages``, keyed by url."""
    chosen = _latest_page_blocks(review_pages, ["url"])
    return _reviews_of(chosen, ["url", *PAGE_KEY, "fetched_at"]).select(*MERGE_COLUMNS)


def merge_fetches(folder: str, review_pages: DataFrame) -> None:
    """Bring newly fetched pages into the corpus kept in ``folder``; failed fetches change nothing."""
    pages = X.latest(X.successful(review_pages), ["url"], []).select("url", "fetched_at", "page_id")
    page_store.merge_pages(folder, pages, page_reviews(review_pages))


def stored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews of the corpus kept in ``folder``."""
    return page_store.stored_table(spark, folder, "reviews", MERGE_SCHEMA)


def corpus_merge(spark: SparkSession, base_dir: str,
                 cutoff: dt.datetime = dt.datetime(2026, 10, 22, tzinfo=dt.timezone.utc),
                 folder: str | None = None) -> DataFrame:
    """Keep a corpus in ``folder`` with the fetches before ``cutoff``, then merge the later ones."""
    pages = _review_pages(spark, base_dir)
    folder = folder or run_dir(spark, "corpus_merge")
    merge_fetches(folder, pages.filter(F.col("fetched_at") < F.lit(cutoff)))
    merge_fetches(folder, pages.filter(F.col("fetched_at") >= F.lit(cutoff)))
    reachable = _reachable(spark, base_dir, pages).select(*PAGE_KEY)
    return stored_reviews(spark, folder).join(reachable, PAGE_KEY, "left_semi").select(*MERGE_COLUMNS)


def php_strip_tags_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review title and body cleaned with the character-level PHP-style tag stripper."""
    from filmtone.functions import markup
    from filmtone.functions import text as T

    def clean(col):
        trimmed = F.btrim(col, F.lit(T.MARKUP_TRIM_CHARS))
        stripped = markup.strip_tags_php(T.decode_entities(trimmed))
        return T.collapse_whitespace(F.replace(stripped, F.lit('"'), F.lit("'")))

    blocks = review_blocks(spark, base_dir)
    return blocks.select("page_id", "pos", clean(X.title_html(F.col("header"))).alias("title"),
                         clean(F.col("body_html")).alias("body"))
