"""Full-text search as joins over a term index.

The corpus (catalogue plus tag sets) is tokenised once into postings
``(mid, field, term, tf, field_len)`` with per-field statistics; a batch
of queries is then answered by joining query terms to postings and
aggregating BM25 scores, so no search server is involved.

Relevance follows BM25 with ``k1 = 1.2`` and ``b = 0.75``::

    idf  = ln(1 + (N - df + 0.5) / (df + 0.5))
    bm25 = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg_len))

per field, with ``N`` the number of movies that have tokens in the field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import tokens
from cinerank.functions.ranking import rank_within
from cinerank.operators.term_matches import best_matches
from cinerank.session import materialize

# Corpus fields that are tokenised into the index.
SEARCH_FIELDS = ["name", "descri", "genres", "actors", "directors", "tags"]

K1 = 1.2
B = 0.75


def term_index(corpus: DataFrame, fields: list[str] = SEARCH_FIELDS) -> DataFrame:
    """Postings ``(mid, field, term, tf, field_len)``; null or token-free
    fields give no rows."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text"))
                      for f in fields])
    long = corpus.select("mid", F.inline(pairs))
    tok = (long.select("mid", "field", tokens("text").alias("toks"))
           .where(F.size("toks") > 0)
           .select("mid", "field", F.size("toks").alias("field_len"),
                   F.explode("toks").alias("term")))
    return (tok.groupBy("mid", "field", "term", "field_len")
            .agg(F.count(F.lit(1)).cast("int").alias("tf"))
            .select("mid", "field", "term", "tf", F.col("field_len").cast("int")))


def term_statistics(index: DataFrame) -> DataFrame:
    """``(field, term, df, n_docs, avg_len)`` over the postings.

    Per-field document counts and mean lengths are a handful of rows, so
    their join to the term counts is a broadcast.
    """
    docs = (index.select("mid", "field", "field_len").distinct()
            .groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"),
                                  F.avg("field_len").alias("avg_len")))
    df = index.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return df.join(docs, "field").select("field", "term", "df", "n_docs", "avg_len")


def bm25(tf: Column, field_len: Column, df: Column, n_docs: Column,
         avg_len: Column) -> Column:
    idf = F.log(F.lit(1.0) + (n_docs - df + 0.5) / (df + 0.5))
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * field_len / avg_len))


def scored_postings(index: DataFrame, stats: DataFrame) -> DataFrame:
    """Postings with their BM25 weight, ``(mid, field, term, bm25)``."""
    return index.join(stats, ["field", "term"]).select(
        "mid", "field", "term",
        bm25(F.col("tf"), F.col("field_len"), F.col("df"), F.col("n_docs"),
             F.col("avg_len")).alias("bm25"))


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct tokens of each query, ``(query_id, term)``."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens("text")))
                          .alias("term"))


def _top(hits: DataFrame, key: str, n: int) -> DataFrame:
    return (rank_within(hits.where(F.col("score") > 0), [key],
                        [F.col("score").desc(), F.col("mid").asc()], n)
            .select(key, "mid", "score", F.col("rank").cast("int")))


def text_search(postings: DataFrame, queries: DataFrame,
                fields: tuple[str, ...] = ("name", "descri"), n: int = 100) -> DataFrame:
    """Best ``n`` movies per query: per field the sum of BM25 over the
    query's distinct tokens, the better field's sum as the score."""
    asked = (queries.select("query_id", F.array_distinct(tokens("text")).alias("terms"), F.lit(1).alias("need"))
             .where(F.size("terms") > 0))
    return best_matches(postings.where(F.col("field").isin(*fields)), asked, "query_id", n)


def allowed_edits(length: Column) -> Column:
    """Edits tolerated for a query token of this many characters."""
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


# Characters from a word's start that take part in finding near words.
SPELLING_PREFIX = 7


def spellings(word: Column, deletions: int) -> Column:
    """The start of ``word`` with up to ``deletions`` characters left out.

    Two words within that many edits of each other have a spelling in
    common, so near words are found by an equi-join.
    """
    def shorter(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    found = F.array(F.substring(word, 1, SPELLING_PREFIX))
    for _ in range(deletions):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter))))
    return found


def near_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(q, term, closeness)`` for each word ``q`` and vocabulary ``term``
    within ``allowed_edits`` Levenshtein edits; closeness is one minus the
    edits' share of the longer word."""
    edits = allowed_edits(F.length("q"))
    asked = words.select("q", edits.alias("edits"), F.explode(
        F.when(edits == 0, spellings(F.col("q"), 0)).when(edits == 1, spellings(F.col("q"), 1))
        .otherwise(spellings(F.col("q"), 2))).alias("spelling"))
    known = vocabulary.select("term", F.explode(spellings(F.col("term"), 2)).alias("spelling"))
    return (asked.join(known, "spelling").select("q", "term", "edits").distinct()
            .withColumn("d", F.levenshtein("q", "term", 2))
            .where((F.col("d") >= 0) & (F.col("d") <= F.col("edits")))
            .select("q", "term", (1 - F.col("d") / F.greatest(F.length("q"), F.length("term"))).alias("closeness")))


def fuzzy_search(postings: DataFrame, queries: DataFrame, field: str = "genres",
                 n: int = 100) -> DataFrame:
    """Typo-tolerant search on one field.

    A query token matches a vocabulary term within ``allowed_edits``
    Levenshtein edits; a movie scores its best ``bm25 * (1 - d / max(len))``.
    As a movie's score comes from a single term, only each term's ``n`` best
    movies can be among a query's ``n`` best.  Every different token is
    looked up once, however many queries hold it.
    """
    best_first = [F.col("score").desc(), F.col("mid").asc()]
    p = postings.where(F.col("field") == field).select("term", "mid", F.col("bm25").alias("score"))
    best = rank_within(p, ["term"], best_first, n).drop("rank")
    asked = query_terms(queries).withColumnRenamed("term", "q")
    near = near_terms(asked.select("q").distinct(), p.select("term").distinct())
    per_token = (near.join(best, "term").withColumn("score", F.col("score") * F.col("closeness"))
                 .groupBy("q", "mid").agg(F.max("score").alias("score")))
    hits = (asked.join(rank_within(per_token, ["q"], best_first, n).drop("rank"), "q")
            .groupBy("query_id", "mid").agg(F.max("score").alias("score")))
    return _top(hits, "query_id", n)


def pooled_text(corpus: DataFrame) -> DataFrame:
    """``(mid, text)``: all searched fields of a movie as one text."""
    return corpus.select("mid", F.concat_ws(" ", *SEARCH_FIELDS).alias("text"))


def more_like_this(index: DataFrame, seeds: DataFrame, n_catalogue: int,
                   n: int = 20, max_terms: int = 25, min_tf: int = 2, min_df: int = 5,
                   min_match: float = 0.3) -> DataFrame:
    """Movies whose pooled text resembles each seed movie's.

    ``index`` holds the postings of the pooled texts and is read more than
    once, so it should be a written table.  A seed queries with its
    ``max_terms`` best terms by ``tf * idf`` among terms with
    ``tf >= min_tf`` and ``df >= min_df`` (ties by term); another movie
    qualifies when it contains at least ``max(1, floor(min_match * k))`` of
    the seed's ``k`` terms and scores the sum of their BM25 weights.  The
    best ``n`` per seed are kept, ties by mid.
    """
    avg_len = (index.select("mid", "field_len").distinct()
               .agg(F.avg("field_len")).first()[0] or 1.0)
    # Written, so that a short list of terms is broadcast to the postings.
    dfs = materialize(index.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "document_frequencies")
    idf = F.log(F.lit(1.0) + (F.lit(n_catalogue) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    known = index.join(dfs, "term")
    seed_terms = rank_within(
        known.where((F.col("tf") >= min_tf) & (F.col("df") >= min_df))
        .join(seeds.select("mid").distinct(), "mid", "left_semi")
        .select(F.col("mid").alias("seed_mid"), "term", (F.col("tf") * idf).alias("tfidf")),
        ["seed_mid"], [F.col("tfidf").desc(), F.col("term").asc()], max_terms, "pos")
    asked = materialize(seed_terms.groupBy("seed_mid").agg(
        F.collect_list("term").alias("terms"),
        F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) * min_match)).cast("int").alias("need")), "seed_terms")
    weighted = known.select("mid", "field", "term", bm25(
        F.col("tf"), F.col("field_len"), F.col("df"), F.lit(n_catalogue), F.lit(avg_len)).alias("bm25"))
    # One more than wanted, as a seed finds itself.
    found = best_matches(weighted, asked, "seed_mid", n + 1).drop("rank")
    return (rank_within(found.where(F.col("mid") != F.col("seed_mid")), ["seed_mid"],
                        [F.col("score").desc(), F.col("mid").asc()], n)
            .select("seed_mid", "mid", "score", F.col("rank").cast("int")))
