"""Feed jobs: the blended 'guess you like' feed, the 'wish list' feed and
the genre fallback that fills an empty feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.ranking import explode_recs
from cinerank.operators import catalogue as cat
from cinerank.operators import feeds, lists, stats
from cinerank.plans.common import (KNOWN_REQUESTS_SQL, MEAN_SCORES_SQL, SECONDS_SQL,
                                   known_requests, load)
from cinerank.plans.search import ALL_FIELDS, _index_sql, more_like_this_for, \
    more_like_this_ctes
from cinerank.plans.statistics import GENRE_NAMES_SQL
from cinerank.session import materialize, materialize_last


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return known_requests(spark, root, ("uid", "pref_genres"))


def blended_lists(spark: SparkSession, root: str, requests: DataFrame) -> tuple[DataFrame, ...]:
    """The guess requests with their anchors, and the item, content and live
    lists that their pages blend."""
    ratings, neighbours, stream_lists = load(spark, root, "ratings", "movie_neighbours",
                                             "stream_lists")
    # Written, as every list is looked up for these requests.
    guess = materialize(feeds.with_anchors(
        requests.where(F.col("feed") == "guess")
        .select("request_id", "uid", "anchor_mid", "num"), ratings), "anchored_requests")
    item = explode_recs(neighbours.withColumnRenamed("mid", "src_mid"), "src_mid")
    content = materialize_last(lambda: more_like_this_for(spark, root, guess.select(F.col("anchor").alias("mid")))
                               .select("seed_mid", "mid", "score"), "more_like_this")
    live = explode_recs(stream_lists, "uid")
    return guess, item, content, live


def _hybrid_rows(spark: SparkSession, root: str, requests: DataFrame,
                 combine: str) -> DataFrame:
    return feeds.hybrid(*blended_lists(spark, root, requests), combine)


def hybrid_recs(spark: SparkSession, root: str) -> DataFrame:
    """Blended feed per guess request: similar movies, more-like-this and
    the live list, weighted and concatenated, cut to the requested length."""
    return _hybrid_rows(spark, root, _requests(spark, root), "union")


def hybrid_recs_summed(spark: SparkSession, root: str) -> DataFrame:
    """Blended feed in which a movie found by several lists takes one slot
    with the sum of its weighted scores."""
    return _hybrid_rows(spark, root, _requests(spark, root), "sum")


def _wish_rows(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    (user_lists,) = load(spark, root, "user_lists")
    wish = requests.where(F.col("feed") == "wish").select("request_id", "uid", "num")
    return lists.list_top(user_lists, "uid", wish, "num") \
        .select("request_id", "mid", "score", F.col("rank").cast("int"))


def _fallback(spark: SparkSession, root: str, requests: DataFrame, served: DataFrame,
              seed: int) -> DataFrame:
    movies, ratings = load(spark, root, "movies", "ratings")
    empty = requests.join(served.select("request_id").distinct(), "request_id", "left_anti")
    tops = stats.genre_top_movies(movies, ratings)
    return feeds.cold_start(empty.select("request_id", "uid", "pref_genres", "num"), tops,
                            seed)


def cold_start_fallback(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Genre top lists for requests whose guess or wish feed is empty."""
    requests = _requests(spark, root)
    served = (_hybrid_rows(spark, root, requests, "union").select("request_id")
              .unionByName(_wish_rows(spark, root, requests).select("request_id")))
    return _fallback(spark, root, requests, materialize(served.distinct(), "served_requests"), seed)


def _feed_page(spark: SparkSession, root: str, feed: str, seed: int) -> DataFrame:
    movies, ratings = load(spark, root, "movies", "ratings")
    requests = _requests(spark, root).where(F.col("feed") == feed)
    rows = (_hybrid_rows(spark, root, requests, "union") if feed == "guess"
            else _wish_rows(spark, root, requests))
    # Read by the page and by the search for empty feeds.
    rows = materialize(rows, "feed")
    listed = rows.select("request_id", "mid", "rank", "score",
                         F.lit(False).alias("fallback"))
    fallback = _fallback(spark, root, requests, rows, seed).select(
        "request_id", "mid", "rank", "score", F.lit(True).alias("fallback"))
    return (cat.hydrate(listed.unionByName(fallback), ["request_id"], cat.catalogue(movies),
                        ratings, extra=("fallback",))
            .select("request_id", "mid", F.col("rank").cast("int"), "rec_score", "name",
                    "avg_score", "fallback"))


def guess_feed(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """The 'guess you like' page: blended recommendations, else the genre
    fallback, as movie rows."""
    return _feed_page(spark, root, "guess", seed)


def wish_feed(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """The 'wish list' page: stored offline recommendations, else the genre
    fallback, as movie rows."""
    return _feed_page(spark, root, "wish", seed)


# Result SQL (DuckDB).

def _stored_list_sql(name: str, table: str, key: str) -> str:
    return f"""{name}_flat AS (SELECT {key} AS key, unnest(recs) AS rec FROM {table}),
{name} AS (SELECT key, rec.mid AS mid, rec.score AS score,
                  row_number() OVER (PARTITION BY key ORDER BY rec.score DESC, rec.mid) AS pos
           FROM {name}_flat WHERE rec IS NOT NULL AND rec.mid IS NOT NULL)"""


HYBRID_PARTS_SQL = f"""{_index_sql(ALL_FIELDS)}, {KNOWN_REQUESTS_SQL},
latest AS (SELECT uid, arg_max(mid, ({SECONDS_SQL}, mid)) AS latest_mid FROM ratings GROUP BY uid),
reqs AS (SELECT k.request_id, k.uid, coalesce(k.anchor_mid, l.latest_mid) AS anchor, k.num
         FROM known k LEFT JOIN latest l USING (uid)
         WHERE k.feed = 'guess' AND coalesce(k.anchor_mid, l.latest_mid) IS NOT NULL),
anchors AS (SELECT DISTINCT anchor AS mid FROM reqs),
{more_like_this_ctes("anchors")},
{_stored_list_sql("item_l", "movie_neighbours", "mid")},
content_l AS (SELECT seed_mid AS key, mid, score,
                     row_number() OVER (PARTITION BY seed_mid ORDER BY score DESC, mid) AS pos
              FROM mlt),
{_stored_list_sql("live_l", "stream_lists", "uid")},
parts AS (
  SELECT r.request_id, i.mid, i.score * 0.3 AS score, 'item' AS source, 0 AS so, r.num
  FROM reqs r JOIN item_l i ON i.key = r.anchor AND i.pos <= r.num
  UNION ALL
  SELECT r.request_id, c.mid, c.score * 0.3, 'content', 1, r.num
  FROM reqs r JOIN content_l c ON c.key = r.anchor AND c.pos <= r.num
  UNION ALL
  SELECT r.request_id, l.mid, l.score * 0.4, 'live', 2, r.num
  FROM reqs r JOIN live_l l ON l.key = r.uid AND l.pos <= r.num),
hyb_ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, mid, so)
               AS rank FROM parts),
hyb AS (SELECT request_id, CAST(rank AS INTEGER) AS rank, mid, score, source
        FROM hyb_ranked WHERE rank <= num)"""

HYBRID_RECS_SQL = f"WITH {HYBRID_PARTS_SQL}\nSELECT * FROM hyb"

HYBRID_RECS_SUMMED_SQL = f"""WITH {HYBRID_PARTS_SQL},
summed AS (SELECT request_id, mid, sum(score) AS score, max(num) AS num,
                  CAST(count(DISTINCT source) AS INTEGER) AS sources
           FROM parts GROUP BY request_id, mid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, mid) AS rank
           FROM summed)
SELECT request_id, CAST(rank AS INTEGER) AS rank, mid, score, sources FROM ranked
WHERE rank <= num"""

_FALLBACK_SQL = f"""{HYBRID_PARTS_SQL},
{_stored_list_sql("wish_l", "user_lists", "uid")},
wish_merged AS (SELECT key, mid, max(score) AS score FROM wish_l GROUP BY key, mid),
wish_ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY score DESC, mid) AS pos
                FROM wish_merged),
wtop AS (SELECT k.request_id, w.mid, w.score, CAST(w.pos AS INTEGER) AS rank
         FROM known k JOIN wish_ranked w ON w.key = k.uid AND w.pos <= k.num
         WHERE k.feed = 'wish'),
{GENRE_NAMES_SQL}, {MEAN_SCORES_SQL},
members AS (SELECT DISTINCT g.genres, m.mid FROM movies m
            JOIN genre_names g ON contains(lower(m.genres), lower(g.genres))),
gtop AS (SELECT * FROM (SELECT genres, mid, avg AS score,
           row_number() OVER (PARTITION BY genres ORDER BY round(avg, 6) DESC, mid) AS rank
         FROM members JOIN means USING (mid)) WHERE rank <= 10),
empty AS (SELECT k.* FROM known k
          WHERE (k.feed = 'guess' AND k.request_id NOT IN (SELECT request_id FROM hyb))
             OR (k.feed = 'wish' AND k.request_id NOT IN (SELECT request_id FROM wtop))),
chosen AS (SELECT request_id, feed, num, split_part(
             coalesce(pref_genres, [])[((uid % len(pref_genres)) + len(pref_genres))
                                       % len(pref_genres) + 1], ' ', 1) AS genres
           FROM empty WHERE len(coalesce(pref_genres, [])) > 0),
cold AS (SELECT c.request_id, c.feed, g.genres, g.mid, g.score, CAST(g.rank AS INTEGER) AS rank
         FROM chosen c JOIN gtop g ON g.genres = c.genres AND g.rank <= c.num)"""

COLD_START_FALLBACK_SQL = f"""WITH {_FALLBACK_SQL}
SELECT request_id, genres, mid, score, rank FROM cold"""


def _feed_page_sql(feed: str) -> str:
    served = ("SELECT request_id, mid, rank, score FROM hyb" if feed == "guess"
              else "SELECT request_id, mid, rank, score FROM wtop")
    return f"""WITH {_FALLBACK_SQL},
lst AS (SELECT *, false AS fallback FROM ({served})
        UNION ALL SELECT request_id, mid, rank, score, true FROM cold WHERE feed = '{feed}'),
best AS (SELECT request_id, mid, arg_min(rank, (rank, -score)) AS rank,
                arg_min(score, (rank, -score)) AS rec_score,
                arg_min(fallback, (rank, -score)) AS fallback
         FROM lst GROUP BY request_id, mid)
SELECT b.request_id, b.mid, b.rank, b.rec_score, c.name, coalesce(m.avg, 0.0) AS avg_score,
       b.fallback
FROM best b JOIN catalogue c USING (mid)
LEFT JOIN means m USING (mid)"""


GUESS_FEED_SQL = _feed_page_sql("guess")
WISH_FEED_SQL = _feed_page_sql("wish")
