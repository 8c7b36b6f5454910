"""Each job with reference SQL must return exactly what DuckDB computes."""

from __future__ import annotations

import pytest

from filmtone.plans import corpus, oracle, social, training
from tests.helpers import duckdb_rows, same_rows, spark_rows

JOBS = {
    "review_file_scan": training.review_file_scan,
    "bad_review_lines": training.bad_review_lines,
    "training_projection": training.training_projection,
    "tokenize": training.tokenize,
    "class_balance": training.class_balance,
    "term_frequency": training.term_frequency,
    "doc_frequency": training.doc_frequency,
    "vocabulary": training.vocabulary,
    "idf": training.idf,
    "corpus_stats": training.corpus_stats,
    "nb_train": training.nb_train,
    "classify_holdout": training.classify_holdout,
    "nb_predict": training.nb_predict,
    "listing_links": corpus.listing_links,
    "latest_page_fetch": corpus.latest_page_fetch,
    "late_posts": social.late_posts,
    "item_rating_summary": training.item_rating_summary,
    "doc_count": training.doc_count,
    "postings": training.postings,
    "frequent_terms": training.frequent_terms,
    "rated_only": training.rated_only,
    "empty_documents": training.empty_documents,
    "page_urls": corpus.page_urls,
    "page_offsets": corpus.page_offsets,
    "term_likelihoods": training.term_likelihoods,
    "tag_mentions": social.tag_mentions,
    "review_blocks": corpus.review_blocks,
    "classify_posts": social.classify_posts,
}


@pytest.mark.parametrize("name", sorted(oracle.statements()))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = JOBS[name](spark, base)
    cols, expected = duckdb_rows(base, oracle.statements()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    ok, why = same_rows(spark_rows(df), expected)
    assert ok, why
