"""Serving jobs: what the web pages show, computed for a whole table of
requests at once instead of one lookup per HTTP call.

Each job resolves request usernames to profiles, cuts stored lists, and
hydrates ranked ids into movie rows with names and mean ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import java_string_hash
from cinerank.functions.ranking import explode_recs
from cinerank.operators import catalogue as cat
from cinerank.operators import lists
from cinerank.plans.common import (CATALOGUE_SQL, KNOWN_REQUESTS_SQL, MEAN_SCORES_SQL,
                                   SECONDS_SQL, known_requests, load)
from cinerank.plans.statistics import HOT_MOVIES_SQL, MOST_RATED_SQL


def _anchor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(uid, mid)`` of requests with an anchor and a known user."""
    return (known_requests(spark, root).where(F.col("anchor_mid").isNotNull())
            .select("uid", F.col("anchor_mid").alias("mid")).distinct())


def movie_details(spark: SparkSession, root: str) -> DataFrame:
    """Requested movies with their mean rating, as the detail page shows."""
    movies, ratings, requests = load(spark, root, "movies", "ratings", "feed_requests")
    return cat.movie_details(cat.catalogue(movies), ratings,
                             cat.requested_mids(requests))


def movie_info_page(spark: SparkSession, root: str) -> DataFrame:
    """Detail page rows: catalogue fields, mean rating and all tags."""
    movies, ratings, tags, requests = load(spark, root, "movies", "ratings", "tags",
                                           "feed_requests")
    return cat.movie_info(cat.catalogue(movies), ratings, tags,
                          cat.requested_mids(requests))


def find_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Whether each requesting user rated the anchor movie, and the score."""
    (ratings,) = load(spark, root, "ratings")
    return cat.find_ratings(ratings, _anchor_pairs(spark, root))


def movie_tags(spark: SparkSession, root: str) -> DataFrame:
    """All tag rows of the requested movies, repeats kept."""
    tags, requests = load(spark, root, "tags", "feed_requests")
    return cat.movie_tags(tags, cat.requested_mids(requests))


def user_movie_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tags each requesting user put on the anchor movie."""
    (tags,) = load(spark, root, "tags")
    return cat.user_movie_tags(tags, _anchor_pairs(spark, root))


def resolve_users(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the usernames named in feed requests, with a found flag."""
    profiles, requests = load(spark, root, "user_profiles", "feed_requests")
    return cat.resolve_users(profiles, requests)


def resolve_users_by_uid(spark: SparkSession, root: str) -> DataFrame:
    """The profile behind each user id in the ratings table."""
    ratings, profiles = load(spark, root, "ratings", "user_profiles")
    return cat.resolve_uids(profiles, ratings)


def tag_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How many users gave each movie a tag, spelling variants merged."""
    (tags,) = load(spark, root, "tags")
    return cat.tag_popularity(tags)


def user_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue movie each requesting user rated, with their score."""
    movies, ratings = load(spark, root, "movies", "ratings")
    uids = known_requests(spark, root).select("uid").distinct()
    return cat.user_rated_movies(ratings, cat.catalogue(movies), uids)


def username_uid_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Usernames whose name-derived 32-bit ids collide."""
    (profiles,) = load(spark, root, "user_profiles")
    return username_collisions(profiles)


def username_collisions(profiles: DataFrame) -> DataFrame:
    """``(uid, n, usernames)`` for every id derived from two or more names."""
    hashed = profiles.select("username", java_string_hash("username").alias("uid")) \
        .distinct()
    return (hashed.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list("username")).alias("usernames"))
            .where(F.col("n") >= 2))


def hydrate_recs(spark: SparkSession, root: str) -> DataFrame:
    """Stored offline lists as movie rows: unknown ids drop out, repeats
    collapse to their best position, rank and mean rating kept apart."""
    user_lists, movies, ratings = load(spark, root, "user_lists", "movies", "ratings")
    entries = explode_recs(user_lists, "uid", with_position=True) \
        .withColumnRenamed("pos", "rank")
    return cat.hydrate(entries, ["uid"], cat.catalogue(movies), ratings) \
        .select("uid", "mid", F.col("rank").cast("int"), "rec_score", "name",
                "avg_score")


def similar_movies_top(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The ``n`` most similar movies of each requested movie."""
    neighbours, requests = load(spark, root, "movie_neighbours", "feed_requests")
    return _similar_top(neighbours, cat.requested_mids(requests), n)


def _similar_top(neighbours: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    src = neighbours.withColumnRenamed("mid", "src_mid")
    ranked = lists.ranked_lists(src, "src_mid",
                                wanted.withColumnRenamed("mid", "src_mid"))
    return ranked.where(F.col("rank") <= n).select(
        "src_mid", "mid", "score", F.col("rank").cast("int"))


def user_recs_top(spark: SparkSession, root: str) -> DataFrame:
    """First ``num`` entries of the stored offline list per wish request."""
    (user_lists,) = load(spark, root, "user_lists")
    requests = known_requests(spark, root).where(F.col("feed") == "wish")
    return lists.list_top(user_lists, "uid", requests.select("request_id", "uid", "num"),
                          "num").select("request_id", "mid", "score",
                                        F.col("rank").cast("int"))


def stream_recs_top(spark: SparkSession, root: str) -> DataFrame:
    """First ``num`` entries of the stored live list per feed request."""
    (stream_lists,) = load(spark, root, "stream_lists")
    requests = known_requests(spark, root)
    return lists.list_top(stream_lists, "uid", requests.select("request_id", "uid", "num"),
                          "num").select("request_id", "mid", "score",
                                        F.col("rank").cast("int"))


def similar_movies_page(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The similar-movies page of each requested movie as movie rows."""
    movies, ratings = load(spark, root, "movies", "ratings")
    top = similar_movies_top(spark, root, n)
    return cat.hydrate(top, ["src_mid"], cat.catalogue(movies), ratings) \
        .select("src_mid", "mid", F.col("rank").cast("int"), "rec_score", "name",
                "avg_score")


def hot_feed(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The hot page: the hot list as movie rows."""
    movies, ratings = load(spark, root, "movies", "ratings")
    hot = lists.hot_movies(ratings, n).withColumn("score", F.lit(0.0))
    return cat.hydrate(hot, [], cat.catalogue(movies), ratings,
                       extra=("yearmonth", "count")) \
        .select("mid", F.col("rank").cast("int"), "yearmonth", "count", "name",
                "avg_score")


def most_rated_feed(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The most-rated page: the most-rated list as movie rows."""
    movies, ratings = load(spark, root, "movies", "ratings")
    top = lists.most_rated(ratings, n).withColumn("score", F.lit(0.0))
    return cat.hydrate(top, [], cat.catalogue(movies), ratings, extra=("count",)) \
        .select("mid", F.col("rank").cast("int"), "count", "name", "avg_score")


def search_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue movie with its distinct tags joined into one text."""
    movies, tags = load(spark, root, "movies", "tags")
    return cat.search_corpus(cat.catalogue(movies), tags)


def holdout_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Error of the stored offline predictions against the given ratings.

    The prediction of a pair is its largest stored score; every rating row
    with a prediction counts once, repeats included.
    """
    ratings, user_lists = load(spark, root, "ratings", "user_lists")
    predicted = (explode_recs(user_lists, "uid").groupBy("uid", "mid")
                 .agg(F.max("score").alias("prediction")))
    joined = ratings.join(predicted, ["uid", "mid"], "inner")
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))).alias("rmse"))


# Result SQL (DuckDB) for the jobs above.

REQUESTED_SQL = "requested AS (SELECT DISTINCT anchor_mid AS mid FROM feed_requests " \
                "WHERE anchor_mid IS NOT NULL)"

ANCHOR_PAIRS_SQL = KNOWN_REQUESTS_SQL + """,
pairs AS (SELECT DISTINCT uid, anchor_mid AS mid FROM known WHERE anchor_mid IS NOT NULL)"""

MOVIE_DETAILS_SQL = f"""
WITH {CATALOGUE_SQL}, {MEAN_SCORES_SQL}, {REQUESTED_SQL}
SELECT c.mid, c.name, c.descri, c.genres, c.issue, coalesce(m.avg, 0.0) AS score
FROM catalogue c JOIN requested USING (mid) LEFT JOIN means m USING (mid)"""

MOVIE_INFO_PAGE_SQL = f"""
WITH {CATALOGUE_SQL}, {MEAN_SCORES_SQL}, {REQUESTED_SQL},
tag_lists AS (SELECT mid, list(tag ORDER BY tag) AS tags FROM tags GROUP BY mid)
SELECT c.mid, c.name, c.genres, c.issue, coalesce(m.avg, 0.0) AS score,
       coalesce(t.tags, []::VARCHAR[]) AS tags
FROM catalogue c JOIN requested USING (mid) LEFT JOIN means m USING (mid)
LEFT JOIN tag_lists t USING (mid)"""

FIND_RATINGS_SQL = f"""
WITH {ANCHOR_PAIRS_SQL},
latest AS (SELECT uid, mid, arg_max(score, ({SECONDS_SQL}, score)) AS score
           FROM ratings GROUP BY uid, mid)
SELECT p.uid, p.mid, l.uid IS NOT NULL AS found, l.score
FROM pairs p LEFT JOIN latest l USING (uid, mid)"""

MOVIE_TAGS_SQL = f"""
WITH {REQUESTED_SQL}
SELECT t.mid, t.uid, t.tag, t.timestamp FROM tags t JOIN requested USING (mid)"""

USER_MOVIE_TAGS_SQL = f"""
WITH {ANCHOR_PAIRS_SQL}
SELECT t.uid, t.mid, t.tag, t.timestamp FROM tags t JOIN pairs USING (uid, mid)"""

RESOLVE_USERS_BY_UID_SQL = """
WITH first_profile AS (
  SELECT * FROM user_profiles
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY timestamp, username) = 1)
SELECT r.uid, p.uid IS NOT NULL AS found, p.username, p.first, p.pref_genres
FROM (SELECT DISTINCT uid FROM ratings) r LEFT JOIN first_profile p USING (uid)"""

TAG_POPULARITY_SQL = """
WITH clean AS (
  SELECT mid, lower(regexp_replace(tag, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS tag, uid FROM tags)
SELECT mid, tag, count(DISTINCT uid) AS users FROM clean WHERE tag <> '' GROUP BY mid, tag"""

RESOLVE_USERS_SQL = """
SELECT n.username, p.username IS NOT NULL AS found, p.uid, p.first, p.pref_genres
FROM (SELECT DISTINCT username FROM feed_requests) n
LEFT JOIN user_profiles p USING (username)"""

USER_RATED_MOVIES_SQL = f"""
WITH {CATALOGUE_SQL}, {KNOWN_REQUESTS_SQL},
users AS (SELECT DISTINCT uid FROM known)
SELECT r.uid, r.mid, c.name, r.score FROM ratings r JOIN users USING (uid)
JOIN catalogue c USING (mid)"""

USERNAME_UID_COLLISIONS_SQL = """
WITH units AS (
  SELECT username, flatten(list_transform(string_split(username, ''), lambda c:
    CASE WHEN unicode(c) > 65535
         THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
         ELSE [unicode(c)] END)) AS u
  FROM (SELECT DISTINCT username FROM user_profiles)),
hashed AS (
  SELECT username, list_reduce(u, lambda h, x: (h * 31 + x) % 4294967296, 0::BIGINT) AS h
  FROM units),
signed AS (SELECT username, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS uid
           FROM hashed)
SELECT uid, count(*) AS n, list(username ORDER BY username) AS usernames
FROM signed GROUP BY uid HAVING count(*) >= 2"""

LIST_ENTRIES_SQL = """entries AS (
  SELECT uid, unnest(recs) AS rec, unnest(generate_series(1, len(recs))) AS pos
  FROM user_lists)"""

HYDRATE_RECS_SQL = f"""
WITH {CATALOGUE_SQL}, {MEAN_SCORES_SQL}, {LIST_ENTRIES_SQL},
flat AS (SELECT uid, rec.mid AS mid, rec.score AS score, pos FROM entries
         WHERE rec IS NOT NULL AND rec.mid IS NOT NULL),
best AS (SELECT uid, mid, arg_min(pos, (pos, -score)) AS rank,
                arg_min(score, (pos, -score)) AS rec_score
         FROM flat GROUP BY uid, mid)
SELECT b.uid, b.mid, CAST(b.rank AS INTEGER) AS rank, b.rec_score, c.name,
       coalesce(m.avg, 0.0) AS avg_score
FROM best b JOIN catalogue c USING (mid) LEFT JOIN means m USING (mid)"""

SIMILAR_MOVIES_TOP_SQL = f"""
WITH {REQUESTED_SQL},
flat AS (SELECT n.mid AS src_mid, unnest(n.recs) AS rec FROM movie_neighbours n
         JOIN requested r ON r.mid = n.mid),
merged AS (SELECT src_mid, rec.mid AS mid, max(rec.score) AS score FROM flat
           WHERE rec IS NOT NULL AND rec.mid IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src_mid ORDER BY score DESC, mid) AS rank
           FROM merged)
SELECT src_mid, mid, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 6"""


def _list_top_sql(table: str, feed_filter: str) -> str:
    return f"""
WITH {KNOWN_REQUESTS_SQL},
flat AS (SELECT uid, unnest(recs) AS rec FROM {table}),
merged AS (SELECT uid, rec.mid AS mid, max(rec.score) AS score FROM flat
           WHERE rec IS NOT NULL AND rec.mid IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rank
           FROM merged)
SELECT k.request_id, r.mid, r.score, CAST(r.rank AS INTEGER) AS rank
FROM known k JOIN ranked r ON r.uid = k.uid AND r.rank <= k.num
WHERE {feed_filter}"""


USER_RECS_TOP_SQL = _list_top_sql("user_lists", "k.feed = 'wish'")
STREAM_RECS_TOP_SQL = _list_top_sql("stream_lists", "true")


def _hydrated_sql(inner: str, key: str, extra: str = "") -> str:
    key_sel = f"{key}, " if key else ""
    key_grp = f"{key}, " if key else ""
    key_out = f"h.{key}, " if key else ""
    return f"""
WITH {CATALOGUE_SQL}, {MEAN_SCORES_SQL},
lst AS ({inner}),
best AS (SELECT {key_sel}mid, arg_min(rank, (rank, -score)) AS rank,
                arg_min(score, (rank, -score)) AS rec_score{extra}
         FROM lst GROUP BY {key_grp}mid)
SELECT {key_out}h.*, c.name, coalesce(m.avg, 0.0) AS avg_score
FROM best h JOIN catalogue c USING (mid) LEFT JOIN means m USING (mid)"""


SIMILAR_MOVIES_PAGE_SQL = _hydrated_sql(
    SIMILAR_MOVIES_TOP_SQL.replace("WITH ", "WITH ", 1), "src_mid")
HOT_FEED_SQL = _hydrated_sql(
    f"SELECT *, 0.0 AS score FROM ({HOT_MOVIES_SQL})", "",
    ", arg_min(yearmonth, rank) AS yearmonth, arg_min(count, rank) AS count")
MOST_RATED_FEED_SQL = _hydrated_sql(
    f"SELECT *, 0.0 AS score FROM ({MOST_RATED_SQL})", "",
    ", arg_min(count, rank) AS count")

SEARCH_CORPUS_SQL = f"""
WITH {CATALOGUE_SQL},
sets AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags
         FROM (SELECT DISTINCT mid, tag FROM tags) GROUP BY mid)
SELECT c.*, s.tags FROM catalogue c LEFT JOIN sets s USING (mid)"""

HOLDOUT_RMSE_SQL = """
WITH flat AS (SELECT uid, unnest(recs) AS rec FROM user_lists),
pred AS (SELECT uid, rec.mid AS mid, max(rec.score) AS prediction FROM flat
         WHERE rec IS NOT NULL AND rec.mid IS NOT NULL GROUP BY ALL)
SELECT count(*) AS n, sqrt(avg((r.score - p.prediction) ^ 2)) AS rmse
FROM ratings r JOIN pred p USING (uid, mid)"""
