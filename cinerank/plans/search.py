"""Search jobs: the search load (corpus and term statistics), relevance
search of names and descriptions, typo-tolerant genre search,
more-like-this, and the search results page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalogue as cat
from cinerank.operators import search
from cinerank.plans.common import CATALOGUE_SQL, load
from cinerank.session import materialize, work_path
from cinerank.sources.tables import write_table


def _corpus(spark: SparkSession, root: str, with_tags: bool = True) -> DataFrame:
    movies, tags = load(spark, root, "movies", "tags")
    catalog = cat.catalogue(movies)
    return cat.search_corpus(catalog, tags) if with_tags else catalog


def search_index_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The search load.

    Writes the corpus (catalogue entry plus tags text), the postings and the
    per-field term statistics under ``out`` (by default a fresh folder under
    the shared checkpoint folder); returns the postings
    ``(mid, field, term, tf, field_len)`` read back from the written table.
    """
    out = out or work_path(spark, "search_index")
    write_table(_corpus(spark, root), os.path.join(out, "corpus"), cluster_by=["mid"])
    corpus = spark.read.parquet(os.path.join(out, "corpus"))
    write_table(search.term_index(corpus), os.path.join(out, "postings"),
                cluster_by=["term"])
    postings = spark.read.parquet(os.path.join(out, "postings"))
    write_table(search.term_statistics(postings), os.path.join(out, "term_statistics"),
                cluster_by=["field", "term"])
    return postings


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per-field document frequency, document count and mean length."""
    return search.term_statistics(search.term_index(_corpus(spark, root)))


def _postings(corpus: DataFrame, fields: list[str]) -> DataFrame:
    # Written, the corpus is tokenised once and short statistics are broadcast.
    index = materialize(search.term_index(corpus, fields), "index")
    return search.scored_postings(index, materialize(search.term_statistics(index), "term_statistics"))


def search_movies(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """BM25 search of movie names and descriptions for each text query."""
    (requests,) = load(spark, root, "search_requests")
    postings = _postings(_corpus(spark, root, with_tags=False), ["name", "descri"])
    return search.text_search(postings, requests.where(F.col("mode") == "text"),
                              ("name", "descri"), n)


def fuzzy_genre_search(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Typo-tolerant search of genre words for each genre query."""
    (requests,) = load(spark, root, "search_requests")
    postings = _postings(_corpus(spark, root, with_tags=False), ["genres"])
    return search.fuzzy_search(postings, requests.where(F.col("mode") == "genre"),
                               "genres", n)


def more_like_this_for(spark: SparkSession, root: str, seeds: DataFrame,
                       n: int = 20) -> DataFrame:
    """Movies resembling each seed movie in ``seeds (mid)``."""
    corpus = _corpus(spark, root)
    n_catalogue = corpus.count()
    # The index feeds the statistics and the scoring plan; written, the
    # corpus is tokenised once.
    index = materialize(search.term_index(search.pooled_text(corpus), ["text"]), "pooled_index")
    return search.more_like_this(index, seeds, n_catalogue, n)


def more_like_this(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """More-like-this lists for the anchor movies of the feed requests."""
    (requests,) = load(spark, root, "feed_requests")
    return more_like_this_for(spark, root, cat.requested_mids(requests), n)


def search_page(spark: SparkSession, root: str) -> DataFrame:
    """Text and genre search hits as movie rows with mean ratings."""
    movies, ratings = load(spark, root, "movies", "ratings")
    hits = (search_movies(spark, root).unionByName(fuzzy_genre_search(spark, root)))
    return cat.hydrate(hits, ["query_id"], cat.catalogue(movies), ratings) \
        .select("query_id", "mid", F.col("rank").cast("int"), "rec_score", "name",
                "avg_score")


# Result SQL (DuckDB).

TOKENS_SQL = r"regexp_extract_all(lower({x}), '[\p{{L}}\p{{N}}]+')"


def _index_sql(fields: list[str]) -> str:
    union = " UNION ALL ".join(
        f"SELECT mid, '{f}' AS field, {f} AS text FROM corpus" for f in fields)
    tok = TOKENS_SQL.format(x="text")
    return f"""{CATALOGUE_SQL},
tag_sets AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags
             FROM (SELECT DISTINCT mid, tag FROM tags) GROUP BY mid),
corpus AS (SELECT c.*, s.tags FROM catalogue c LEFT JOIN tag_sets s USING (mid)),
field_texts AS ({union}),
toks AS (SELECT mid, field, {tok} AS t FROM field_texts WHERE text IS NOT NULL),
flat AS (SELECT mid, field, len(t) AS field_len, unnest(t) AS term FROM toks WHERE len(t) > 0),
idx AS (SELECT mid, field, term, CAST(count(*) AS INTEGER) AS tf,
               CAST(field_len AS INTEGER) AS field_len
        FROM flat GROUP BY mid, field, term, field_len)"""


ALL_FIELDS = ["name", "descri", "genres", "actors", "directors", "tags"]

SEARCH_INDEX_SQL = f"WITH {_index_sql(ALL_FIELDS)}\nSELECT * FROM idx"

_STATS_SQL = """
docs AS (SELECT field, count(*) AS n_docs, avg(field_len) AS avg_len
         FROM (SELECT DISTINCT mid, field, field_len FROM idx) GROUP BY field),
dfs AS (SELECT field, term, count(*) AS df FROM idx GROUP BY ALL)"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""WITH {_index_sql(ALL_FIELDS)}, {_STATS_SQL}
SELECT f.field, f.term, f.df, d.n_docs, d.avg_len FROM dfs f JOIN docs d USING (field)"""

_POSTINGS_SQL = """
post AS (SELECT i.mid, i.field, i.term,
                ln(1 + (d.n_docs - f.df + 0.5) / (f.df + 0.5)) * i.tf * 2.2
                / (i.tf + 1.2 * (0.25 + 0.75 * i.field_len / d.avg_len)) AS bm25
         FROM idx i JOIN dfs f USING (field, term) JOIN docs d USING (field))"""

_RANK_HITS_SQL = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, mid) AS rank
           FROM hits WHERE score > 0)
SELECT query_id, mid, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 100"""

SEARCH_MOVIES_SQL = f"""WITH {_index_sql(["name", "descri"])}, {_STATS_SQL}, {_POSTINGS_SQL},
q AS (SELECT DISTINCT query_id, unnest({TOKENS_SQL.format(x="text")}) AS term
      FROM search_requests WHERE mode = 'text'),
per_field AS (SELECT query_id, mid, field, sum(bm25) AS s FROM q JOIN post USING (term) GROUP BY ALL),
hits AS (SELECT query_id, mid, max(s) AS score FROM per_field GROUP BY ALL),
{_RANK_HITS_SQL}"""

FUZZY_GENRE_SEARCH_SQL = f"""WITH {_index_sql(["genres"])}, {_STATS_SQL}, {_POSTINGS_SQL},
vocab AS (SELECT DISTINCT term FROM post),
q AS (SELECT DISTINCT query_id, unnest({TOKENS_SQL.format(x="text")}) AS q
      FROM search_requests WHERE mode = 'genre'),
matched AS (SELECT query_id, q, term, levenshtein(q, term) AS d FROM q CROSS JOIN vocab
            WHERE levenshtein(q, term) <= CASE WHEN length(q) <= 2 THEN 0
                                               WHEN length(q) <= 5 THEN 1 ELSE 2 END),
weighted AS (SELECT query_id, mid, bm25 * (1 - d / greatest(length(term), length(q))) AS s
             FROM matched JOIN post USING (term)),
hits AS (SELECT query_id, mid, max(s) AS score FROM weighted GROUP BY ALL),
{_RANK_HITS_SQL}"""

def more_like_this_ctes(seeds: str) -> str:
    """CTEs ending in ``mlt (seed_mid, mid, score, rank)`` for the seed
    movies in CTE ``seeds (mid)``; they follow the index CTEs."""
    return f"""
pooled AS (SELECT mid, term, sum(tf) AS tf FROM idx GROUP BY ALL),
lens AS (SELECT mid, sum(field_len) AS len
         FROM (SELECT DISTINCT mid, field, field_len FROM idx) GROUP BY mid),
n_cat AS (SELECT count(*) AS n FROM catalogue),
avg_len AS (SELECT avg(len) AS a FROM lens),
pooled_df AS (SELECT term, count(*) AS df FROM pooled GROUP BY term),
w AS (SELECT p.mid, p.term, p.tf, d.df,
             ln(1 + (n_cat.n - d.df + 0.5) / (d.df + 0.5)) AS idf,
             ln(1 + (n_cat.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * l.len / avg_len.a)) AS bm25
      FROM pooled p JOIN pooled_df d USING (term) JOIN lens l USING (mid) CROSS JOIN n_cat
      CROSS JOIN avg_len),
seed_terms AS (SELECT * FROM (
    SELECT w.mid AS seed_mid, term,
           row_number() OVER (PARTITION BY w.mid ORDER BY tf * idf DESC, term) AS pos
    FROM w JOIN (SELECT DISTINCT mid FROM {seeds}) USING (mid)
    WHERE tf >= 2 AND df >= 5) WHERE pos <= 25),
need AS (SELECT seed_mid, greatest(1, floor(count(*) * 0.3)) AS need
         FROM seed_terms GROUP BY seed_mid),
mlt_hits AS (SELECT s.seed_mid, w.mid, count(*) AS matched, sum(w.bm25) AS score
             FROM seed_terms s JOIN w USING (term) WHERE w.mid <> s.seed_mid GROUP BY ALL),
mlt_ranked AS (SELECT h.*, row_number() OVER (PARTITION BY h.seed_mid ORDER BY score DESC, mid)
               AS rank FROM mlt_hits h JOIN need USING (seed_mid) WHERE matched >= need),
mlt AS (SELECT seed_mid, mid, score, CAST(rank AS INTEGER) AS rank FROM mlt_ranked
        WHERE rank <= 20)"""


MORE_LIKE_THIS_SQL = f"""WITH {_index_sql(ALL_FIELDS)},
seeds AS (SELECT DISTINCT anchor_mid AS mid FROM feed_requests WHERE anchor_mid IS NOT NULL),
{more_like_this_ctes("seeds")}
SELECT * FROM mlt"""


def _search_page_sql() -> str:
    from cinerank.plans.pages import _hydrated_sql
    hits = (f"SELECT * FROM ({SEARCH_MOVIES_SQL}) UNION ALL "
            f"SELECT * FROM ({FUZZY_GENRE_SEARCH_SQL})")
    return _hydrated_sql(hits, "query_id")


SEARCH_PAGE_SQL = _search_page_sql()
