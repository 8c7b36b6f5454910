"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the stored tables as views named after them and
recomputes a job's result by brute force - dense Naive Bayes scores over every
class, plain ``GROUP BY`` statistics - so that tests can compare the Spark
plans, which use other formulations, against an independent definition.
"""

from __future__ import annotations

# Good lines of the review file, split honouring quotes, as typed review rows.
REVIEW_ROWS_CTE = r"""
lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS l FROM review_lines
),
split AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(';' || l, ';("[^"]*"?[^;]*|[^;]*)', 1),
                        lambda x: regexp_replace(x, '^"([^"]*)"?', '\1')) AS f
  FROM lines
),
checked AS (
  SELECT *, CASE
      WHEN len(f) < 6 THEN 'short'
      WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'id'
      WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'label'
    END AS reason
  FROM split
),
reviews AS (
  SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS review_id, f[2] AS item_id, f[3] AS url,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END
           AS rating,
         CAST(f[5] AS DOUBLE) AS label, f[6] AS title, coalesce(f[7], '') AS body
  FROM checked WHERE reason IS NULL
),
docs AS (
  SELECT file_name, line_no, review_id AS doc_id, coalesce(title, '') AS text, label,
         regexp_replace(lower(coalesce(title, '')), '[^a-z0-9 ]', '', 'g') AS n
  FROM reviews
),
tok AS (
  SELECT file_name, line_no, doc_id, text, label,
         CASE WHEN n = '' THEN [''] WHEN rtrim(n) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(n), ' ') END AS tokens
  FROM docs
)"""

REVIEW_FILE_SCAN_SQL = f"WITH {REVIEW_ROWS_CTE}\nSELECT * FROM reviews"

BAD_REVIEW_LINES_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                        "SELECT file_name, line_no, reason, line FROM checked "
                        "WHERE reason IS NOT NULL")

TRAINING_PROJECTION_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                           "SELECT file_name, line_no, doc_id, text, label FROM docs")

TOKENIZE_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                "SELECT file_name, line_no, doc_id, tokens, len(tokens)::INTEGER AS n_tokens "
                "FROM tok")

CLASS_BALANCE_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                     "SELECT label, count(*) AS n_docs, count(*) / (SELECT count(*) FROM tok) "
                     "AS share FROM tok GROUP BY label")

TERM_FREQUENCY_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                      "SELECT file_name, line_no, doc_id, term, count(*) AS tf FROM "
                      "(SELECT file_name, line_no, doc_id, unnest(tokens) AS term FROM tok) "
                      "GROUP BY ALL")

DOC_FREQUENCY_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                     "SELECT term, count(DISTINCT doc_id) AS df FROM "
                     "(SELECT doc_id, unnest(tokens) AS term FROM tok) GROUP BY term")

VOCABULARY_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                  "SELECT term, (row_number() OVER (ORDER BY term COLLATE \"binary\") - 1)"
                  "::INTEGER AS term_id FROM (SELECT DISTINCT unnest(tokens) AS term FROM tok)")

IDF_SQL = (f"WITH {REVIEW_ROWS_CTE},\n"
           "dfs AS (SELECT term, count(DISTINCT doc_id) AS df FROM "
           "(SELECT doc_id, unnest(tokens) AS term FROM tok) GROUP BY term)\n"
           "SELECT term, df, log10((SELECT count(*) FROM tok) / df) AS idf FROM dfs "
           "WHERE df > 0.05e0 * (SELECT count(*) FROM tok)")

CORPUS_STATS_SQL = (f"WITH {REVIEW_ROWS_CTE},\n"
                    "dfs AS (SELECT term, count(DISTINCT doc_id) AS df FROM "
                    "(SELECT doc_id, unnest(tokens) AS term FROM tok) GROUP BY term)\n"
                    "SELECT (SELECT count(*) FROM tok) AS n_docs,\n"
                    "  (SELECT coalesce(sum(len(tokens)), 0) FROM tok)::BIGINT AS n_tokens,\n"
                    "  (SELECT sum(df) FROM dfs)::BIGINT AS n_postings,\n"
                    "  (SELECT count(*) FROM dfs) AS vocabulary_size,\n"
                    "  (SELECT count(*) FROM dfs WHERE df > 0.05e0 * (SELECT count(*) FROM tok))"
                    " AS n_frequent,\n"
                    "  (SELECT coalesce(max(df), 0) FROM dfs WHERE term = '')::BIGINT"
                    " AS empty_term_df,\n"
                    "  (SELECT count(DISTINCT doc_id) FROM tok) AS distinct_ids")

# Naive Bayes with smoothing 1 in its dense form: every class scores every document.
NB_MODEL_CTE = r"""
classes AS (SELECT label, count(*) AS n_c, sum(len(tokens)) AS t_c FROM train GROUP BY label),
consts AS (
  SELECT (SELECT count(*) FROM train) AS n, (SELECT count(*) FROM classes) AS k,
         (SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM train)) AS v
),
tc AS (
  SELECT label, t AS term, count(*) AS n
  FROM (SELECT label, unnest(tokens) AS t FROM train) GROUP BY ALL
),
vocab AS (SELECT DISTINCT term FROM tc),
test_tf AS (
  SELECT key1, key2, t AS term, count(*) AS tf
  FROM (SELECT key1, key2, unnest(tokens) AS t FROM test) GROUP BY ALL
),
known AS (SELECT * FROM test_tf WHERE term IN (SELECT term FROM vocab)),
scores AS (
  SELECT d.key1, d.key2, c.label,
         ln((c.n_c + 1.0) / (consts.n + consts.k))
           + coalesce(sum(kn.tf * ln((coalesce(tc.n, 0) + 1.0) / (c.t_c + consts.v))), 0)
           AS score
  FROM test d CROSS JOIN classes c CROSS JOIN consts
  LEFT JOIN known kn ON kn.key1 = d.key1 AND kn.key2 IS NOT DISTINCT FROM d.key2
  LEFT JOIN tc ON tc.label = c.label AND tc.term = kn.term
  GROUP BY d.key1, d.key2, c.label, c.n_c, c.t_c, consts.n, consts.k, consts.v
),
best AS (
  SELECT key1, key2, label AS prediction, score,
         row_number() OVER (PARTITION BY key1, key2 ORDER BY score DESC, label) AS r
  FROM scores
)"""

CLASSIFY_HOLDOUT_SQL = (
    f"WITH {REVIEW_ROWS_CTE},\n"
    "train AS (SELECT * FROM tok WHERE (doc_id % 5 + 5) % 5 <> 0),\n"
    "test AS (SELECT file_name AS key1, line_no AS key2, doc_id, label, tokens FROM tok "
    "WHERE (doc_id % 5 + 5) % 5 = 0),\n"
    f"{NB_MODEL_CTE}\n"
    "SELECT t.key1 AS file_name, t.key2 AS line_no, t.doc_id, t.label, b.prediction, b.score\n"
    "FROM test t JOIN best b ON b.key1 = t.key1 AND b.key2 = t.key2 AND b.r = 1")

NB_TRAIN_SQL = (
    f"WITH {REVIEW_ROWS_CTE},\n"
    "train AS (SELECT * FROM tok)\n"
    "SELECT label, count(*) AS n_docs, coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,\n"
    "  ln((count(*) + 1.0) / ((SELECT count(*) FROM train) + "
    "(SELECT count(DISTINCT label) FROM train))) AS log_prior\n"
    "FROM train GROUP BY label")

# Posts once per post_id; post tokens collapse white space runs first.
POST_DOCS_CTE = r"""
posts1 AS (SELECT post_id, arg_min_null(text, received_at) AS text FROM posts GROUP BY post_id),
pdocs AS (
  SELECT post_id,
         regexp_replace(lower(regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g')),
                        '[^a-z0-9 ]', '', 'g') AS n
  FROM posts1
)"""

NB_PREDICT_SQL = (
    f"WITH {REVIEW_ROWS_CTE},\n{POST_DOCS_CTE},\n"
    "train AS (SELECT * FROM tok),\n"
    "test AS (SELECT post_id AS key1, NULL::INTEGER AS key2,\n"
    "  CASE WHEN n = '' THEN [''] WHEN rtrim(n) = '' THEN []::VARCHAR[]\n"
    "       ELSE string_split(rtrim(n), ' ') END AS tokens FROM pdocs),\n"
    f"{NB_MODEL_CTE}\n"
    "SELECT key1 AS post_id, prediction, score FROM best WHERE r = 1")

LISTING_LINKS_SQL = r"""
WITH ok AS (SELECT page_id, url, html FROM listing_pages WHERE status = 200 AND html IS NOT NULL),
m AS (
  SELECT page_id, url,
         unnest(regexp_extract_all(html, '<a href="/title/([^/]+)/">[^<]+</a>', 1)) AS item_id,
         generate_subscripts(regexp_extract_all(html, '<a href="/title/([^/]+)/">[^<]+</a>', 1), 1)
           AS k
  FROM ok
)
SELECT page_id, url, (k - 1)::INTEGER AS pos, item_id FROM m"""

LATEST_PAGE_FETCH_SQL = r"""
WITH ok AS (SELECT * FROM review_pages WHERE status = 200 AND html IS NOT NULL),
ranked AS (
  SELECT url, page_id, item_id, page_offset, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS r
  FROM ok
),
n AS (SELECT url, count(*) AS n_fetches FROM review_pages GROUP BY url)
SELECT r.url, page_id, item_id, page_offset, fetched_at, n.n_fetches
FROM ranked r JOIN n USING (url) WHERE r.r = 1"""

LATE_POSTS_SQL = r"""
WITH first AS (
  SELECT post_id, arg_min(created_at, received_at) AS created_at, min(received_at) AS received_at
  FROM posts GROUP BY post_id
)
SELECT post_id, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay_seconds
FROM first WHERE epoch_us(received_at) - epoch_us(created_at) > 86400000000"""

ITEM_RATING_SUMMARY_SQL = (
    f"WITH {REVIEW_ROWS_CTE}\n"
    "SELECT item_id, count(*) AS n_reviews,\n"
    "  count(*) FILTER (WHERE label = 0) AS n_unrated,\n"
    "  count(*) FILTER (WHERE label = 1) AS n_bad,\n"
    "  count(*) FILTER (WHERE label = 2) AS n_moderate,\n"
    "  count(*) FILTER (WHERE label = 3) AS n_good,\n"
    "  avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS avg_rating,\n"
    "  CASE WHEN count(*) FILTER (WHERE label IN (1, 2, 3)) > 0 THEN\n"
    "    count(*) FILTER (WHERE label = 3) / count(*) FILTER (WHERE label IN (1, 2, 3)) END\n"
    "    AS good_share\n"
    "FROM reviews GROUP BY item_id")


DOC_COUNT_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                 "SELECT count(*) AS n_docs, count(*) * 0.05e0 AS threshold FROM tok")

POSTINGS_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                "SELECT DISTINCT unnest(tokens) AS term, doc_id FROM tok")

FREQUENT_TERMS_SQL = (f"WITH {REVIEW_ROWS_CTE},\n"
                      "dfs AS (SELECT term, count(DISTINCT doc_id) AS df FROM "
                      "(SELECT doc_id, unnest(tokens) AS term FROM tok) GROUP BY term)\n"
                      "SELECT term, df FROM dfs WHERE df > 0.05e0 * (SELECT count(*) FROM tok)")

RATED_ONLY_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                  "SELECT file_name, line_no, doc_id, text, label FROM docs WHERE label <> 0")

EMPTY_DOCUMENTS_SQL = (f"WITH {REVIEW_ROWS_CTE}\n"
                       "SELECT file_name, line_no, doc_id, label, len(tokens)::INTEGER AS n_tokens "
                       "FROM tok WHERE len(list_filter(tokens, lambda t: t <> '')) = 0")

PAGE_URLS_SQL = r"""
SELECT item_id, page_offset,
       any_value(replace(replace('http://www.filmreviews.example/title/#id/reviews?start=#offset',
                                 '#id', item_id), '#offset', CAST(page_offset AS VARCHAR)))
         AS built_url,
       bool_and(url = replace(replace(
         'http://www.filmreviews.example/title/#id/reviews?start=#offset', '#id', item_id),
         '#offset', CAST(page_offset AS VARCHAR))) AS matches
FROM review_pages GROUP BY item_id, page_offset"""

PAGE_OFFSETS_SQL = r"""
WITH ok AS (SELECT * FROM review_pages WHERE status = 200 AND html IS NOT NULL),
latest AS (
  SELECT item_id, page_offset, html,
         row_number() OVER (PARTITION BY item_id, page_offset
                            ORDER BY fetched_at DESC, page_id DESC) AS r
  FROM ok
)
SELECT DISTINCT item_id, page_offset,
       CAST(unnest(regexp_extract_all(html,
         '<a title="\d+" href="reviews\?start=(\d+)">\[\d+\]</a>', 1)) AS INTEGER) AS next_offset
FROM latest WHERE r = 1"""


TERM_LIKELIHOODS_SQL = (
    f"WITH {REVIEW_ROWS_CTE},\n"
    "train AS (SELECT * FROM tok),\n"
    "classes AS (SELECT label, sum(len(tokens)) AS t_c FROM train GROUP BY label),\n"
    "tc AS (SELECT label, t AS term, count(*) AS n FROM "
    "(SELECT label, unnest(tokens) AS t FROM train) GROUP BY ALL),\n"
    "vocab AS (SELECT DISTINCT term FROM tc),\n"
    "v AS (SELECT count(*) AS v FROM vocab)\n"
    "SELECT c.label, w.term, coalesce(tc.n, 0) AS n,\n"
    "  ln((coalesce(tc.n, 0) + 1.0) / (c.t_c + v.v)) AS log_theta\n"
    "FROM classes c CROSS JOIN vocab w CROSS JOIN v\n"
    "LEFT JOIN tc ON tc.label = c.label AND tc.term = w.term")

TAG_MENTIONS_SQL = r"""
WITH posts1 AS (
  SELECT post_id, arg_min_null(text, received_at) AS text, min(created_at) AS created_at,
         arg_min(user_id, received_at) AS user_id
  FROM posts GROUP BY post_id
),
tags AS (
  SELECT tag_id, item_id, track_from, track_to,
         lower(regexp_replace(regexp_replace(tag, '^\s+|\s+$', '', 'g'), '^#', '')) AS g
  FROM tracked_tags
),
hashtags AS (
  SELECT DISTINCT post_id, user_id, created_at,
         lower(unnest(regexp_extract_all(coalesce(text, ''), '#([\p{L}\p{Nd}_]+)', 1))) AS g
  FROM posts1
),
hits AS (
  SELECT t.tag_id, h.post_id, h.user_id, h.created_at
  FROM tags t JOIN hashtags h ON h.g = t.g
  WHERE t.track_from <= h.created_at AND (t.track_to IS NULL OR h.created_at < t.track_to)
)
SELECT t.tag_id, t.item_id, count(DISTINCT h.post_id) AS n_posts,
       count(DISTINCT h.user_id) AS n_users, min(h.created_at) AS first_seen,
       max(h.created_at) AS last_seen
FROM tags t LEFT JOIN hits h USING (tag_id) GROUP BY t.tag_id, t.item_id"""

REVIEW_BLOCKS_SQL = r"""
WITH ok AS (SELECT page_id, html FROM review_pages WHERE status = 200 AND html IS NOT NULL),
m AS (
  SELECT page_id,
         regexp_extract_all(html, '<hr[^>]+>[\w\W]*?<div>([\w\W]*?)</div>[\w\W]*?<p>([\w\W]*?)</p>', 1) AS h,
         regexp_extract_all(html, '<hr[^>]+>[\w\W]*?<div>([\w\W]*?)</div>[\w\W]*?<p>([\w\W]*?)</p>', 2) AS b
  FROM ok
)
SELECT page_id, (k - 1)::INTEGER AS pos, h[k] AS header, b[k] AS body_html
FROM m, range(1, len(h) + 1) AS r(k)"""


CLASSIFY_POSTS_SQL = (
    f"WITH {REVIEW_ROWS_CTE},\n"
    "posts1 AS (SELECT post_id, arg_min_null(text, received_at) AS text,\n"
    "  min(created_at) AS created_at FROM posts GROUP BY post_id),\n"
    "tags AS (SELECT item_id, track_from, track_to,\n"
    "  lower(regexp_replace(regexp_replace(tag, '^\\s+|\\s+$', '', 'g'), '^#', '')) AS g\n"
    "  FROM tracked_tags),\n"
    "hashtags AS (SELECT DISTINCT post_id, created_at,\n"
    "  lower(unnest(regexp_extract_all(coalesce(text, ''), '#([\\p{L}\\p{Nd}_]+)', 1))) AS g\n"
    "  FROM posts1),\n"
    "pairs AS (SELECT DISTINCT h.post_id, t.item_id, h.created_at FROM tags t\n"
    "  JOIN hashtags h ON h.g = t.g\n"
    "  WHERE t.track_from <= h.created_at\n"
    "    AND (t.track_to IS NULL OR h.created_at < t.track_to)),\n"
    "pdocs AS (SELECT post_id, regexp_replace(lower(regexp_replace(coalesce(text, ''),\n"
    "  '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')), '[^a-z0-9 ]', '', 'g') AS n\n"
    "  FROM posts1 WHERE post_id IN (SELECT post_id FROM pairs)),\n"
    "train AS (SELECT * FROM tok),\n"
    "test AS (SELECT post_id AS key1, NULL::INTEGER AS key2,\n"
    "  CASE WHEN n = '' THEN [''] WHEN rtrim(n) = '' THEN []::VARCHAR[]\n"
    "       ELSE string_split(rtrim(n), ' ') END AS tokens FROM pdocs),\n"
    f"{NB_MODEL_CTE}\n"
    "SELECT p.post_id, p.item_id, p.created_at, b.prediction, b.score\n"
    "FROM pairs p JOIN best b ON b.key1 = p.post_id AND b.r = 1")


def statements() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "review_file_scan": REVIEW_FILE_SCAN_SQL,
        "bad_review_lines": BAD_REVIEW_LINES_SQL,
        "training_projection": TRAINING_PROJECTION_SQL,
        "tokenize": TOKENIZE_SQL,
        "class_balance": CLASS_BALANCE_SQL,
        "term_frequency": TERM_FREQUENCY_SQL,
        "doc_frequency": DOC_FREQUENCY_SQL,
        "vocabulary": VOCABULARY_SQL,
        "idf": IDF_SQL,
        "corpus_stats": CORPUS_STATS_SQL,
        "nb_train": NB_TRAIN_SQL,
        "classify_holdout": CLASSIFY_HOLDOUT_SQL,
        "nb_predict": NB_PREDICT_SQL,
        "listing_links": LISTING_LINKS_SQL,
        "latest_page_fetch": LATEST_PAGE_FETCH_SQL,
        "late_posts": LATE_POSTS_SQL,
        "item_rating_summary": ITEM_RATING_SUMMARY_SQL,
        "doc_count": DOC_COUNT_SQL,
        "postings": POSTINGS_SQL,
        "frequent_terms": FREQUENT_TERMS_SQL,
        "rated_only": RATED_ONLY_SQL,
        "empty_documents": EMPTY_DOCUMENTS_SQL,
        "page_urls": PAGE_URLS_SQL,
        "page_offsets": PAGE_OFFSETS_SQL,
        "term_likelihoods": TERM_LIKELIHOODS_SQL,
        "tag_mentions": TAG_MENTIONS_SQL,
        "review_blocks": REVIEW_BLOCKS_SQL,
        "classify_posts": CLASSIFY_POSTS_SQL,
    }
