"""Maintenance jobs: apply the writes made through the service (sign-ups,
preference changes, tag edits, rating and movie deletions) to the base
tables as new table versions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalogue as cat
from cinerank.operators import maintenance as mt
from cinerank.plans.common import SECONDS_SQL, load
from cinerank.plans.live import EVENTS_SQL
from cinerank.plans.pages import username_collisions
from cinerank.plans.statistics import rating_statistics_job
from cinerank.session import work_path
from cinerank.sources.tables import table_path, write_table


def user_changes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply sign-ups and preference changes to the profile table.

    Writes the new profile version and a report of usernames whose derived
    ids collide under ``out``; returns the new profiles read back.
    """
    out = out or work_path(spark, "user_changes")
    profiles, actions = load(spark, root, "user_profiles", "service_actions")
    write_table(mt.apply_user_changes(profiles, actions),
                os.path.join(out, "user_profiles"), cluster_by=["username"])
    updated = spark.read.parquet(os.path.join(out, "user_profiles"))
    write_table(username_collisions(updated), os.path.join(out, "uid_collisions"))
    return updated


def tag_writes_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply tag additions and removals to the tags table and the corpus.

    Writes the new tags version and the corpus with appended tag texts under
    ``out``; returns the new tags table read back.
    """
    out = out or work_path(spark, "tag_writes")
    tags, profiles, actions, movies = load(spark, root, "tags", "user_profiles",
                                           "service_actions", "movies")
    write_table(mt.apply_tag_changes(tags, profiles, actions), os.path.join(out, "tags"),
                cluster_by=["mid"])
    corpus = cat.search_corpus(cat.catalogue(movies), tags)
    write_table(mt.append_corpus_tags(corpus, tags, profiles, actions),
                os.path.join(out, "corpus"), cluster_by=["mid"])
    return spark.read.parquet(os.path.join(out, "tags"))


def deletions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply rating and movie deletions without cascading.

    Writes the ratings without the unrated rows and the catalogue without
    the deleted movies under ``out``; returns the remaining ratings.
    """
    out = out or work_path(spark, "deletions")
    ratings, movies, profiles, actions = load(spark, root, "ratings", "movies",
                                              "user_profiles", "service_actions")
    write_table(mt.delete_rows(ratings, mt.unrated_pairs(actions, profiles), ["uid", "mid"]),
                os.path.join(out, "ratings"), cluster_by=["uid", "mid"])
    write_table(mt.delete_rows(movies, mt.deleted_movies(actions), ["mid"]),
                os.path.join(out, "movies"), cluster_by=["mid"])
    return spark.read.parquet(os.path.join(out, "ratings"))


def ratings_cleanup_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the ratings to one row per user and movie, in seconds and on the
    five-star scale.

    Writes under ``out`` the clean ratings, the rows whose score is off the
    scale, unchanged, and a report that counts the rows read, quarantined,
    merged and written; returns the clean ratings read back.
    """
    out = out or work_path(spark, "ratings_cleanup")
    (ratings,) = load(spark, root, "ratings")
    write_table(ratings.where(~mt.on_scale()), os.path.join(out, "quarantine"))
    write_table(mt.one_rating_per_pair(ratings.where(mt.on_scale())), table_path(out, "ratings"),
                cluster_by=["uid", "mid"])
    (clean,) = load(spark, out, "ratings")
    read = ratings.agg(F.count(F.lit(1)).alias("read"), F.count_if(~mt.on_scale()).alias("quarantined"))
    written = clean.agg(F.count(F.lit(1)).alias("written"))
    write_table(read.join(written).withColumn("merged", F.expr("read - quarantined - written")),
                os.path.join(out, "report"))
    return clean


def daily_refresh_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring ratings and catalogue up to date with the live ratings and
    deletions, and rebuild the rating statistics from them.

    Writes the new ``ratings`` and ``movies`` tables and the ``statistics``
    folder under ``out``; returns each remaining movie's number of ratings
    and mean score (0 if it has none).
    """
    out = out or work_path(spark, "daily_refresh")
    ratings, movies, lines, profiles, actions = load(
        spark, root, "ratings", "movies", "rating_log", "user_profiles", "service_actions")
    write_table(mt.apply_rating_changes(ratings, lines, profiles, actions),
                table_path(out, "ratings"), cluster_by=["uid", "mid"])
    write_table(mt.delete_rows(movies, mt.deleted_movies(actions), ["mid"]),
                table_path(out, "movies"), cluster_by=["mid"])
    rating_statistics_job(spark, out, os.path.join(out, "statistics"))
    ratings, movies = load(spark, out, "ratings", "movies")
    scores = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"))
    return (cat.catalogue_mids(movies).join(scores, "mid", "left")
            .select("mid", F.coalesce("count", F.lit(0)).alias("count"),
                    F.coalesce("avg_score", F.lit(0.0)).alias("avg_score")))


# Result SQL (DuckDB).

def java_hash_sql(x: str) -> str:
    """32-bit Java string hash of text ``x`` over UTF-16 code units."""
    return f"""(SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (
  SELECT list_reduce(flatten(list_transform(string_split({x}, ''), lambda c:
    CASE WHEN unicode(c) > 65535
         THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
         ELSE [unicode(c)] END)), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) AS h))"""


USER_CHANGES_SQL = f"""
WITH acts AS (SELECT * FROM service_actions WHERE action IN ('register', 'pref')),
base AS (SELECT username, uid, first, timestamp, pref_genres FROM user_profiles),
signups AS (SELECT username, min({{'t': "at", 'id': action_id}}) AS created FROM acts
            WHERE action = 'register' AND username NOT IN (SELECT username FROM base)
            GROUP BY username),
created AS (SELECT username, {java_hash_sql("username")} AS uid, true AS first,
                   CAST(floor(epoch_us(created.t) / 1000) AS BIGINT) AS timestamp, []::VARCHAR[] AS pref_genres, created
            FROM signups),
current AS (SELECT *, NULL AS created FROM base UNION ALL SELECT * FROM created),
prefs AS (SELECT a.username, a."at", a.action_id,
                 CASE WHEN regexp_replace(coalesce(a.value, ''), ',+$', '') = '' THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(a.value, ',+$', ''), ',') END AS pieces
          FROM acts a JOIN current c USING (username)
          WHERE a.action = 'pref' AND (c.created IS NULL OR {{'t': a."at", 'id': a.action_id}} > c.created)),
agg AS (SELECT username, flatten(list(pieces ORDER BY "at", action_id)) AS added
        FROM prefs GROUP BY username)
SELECT c.username, c.uid, CASE WHEN a.username IS NOT NULL THEN false ELSE c.first END AS first,
       c.timestamp,
       CASE WHEN a.username IS NOT NULL
            THEN list_concat(coalesce(c.pref_genres, []::VARCHAR[]), a.added)
            ELSE c.pref_genres END AS pref_genres
FROM current c LEFT JOIN agg a USING (username)"""

TAG_WRITES_SQL = """
WITH acts AS (SELECT p.uid, a.mid, a.value AS tag, a.action, a."at", a.action_id
              FROM service_actions a JOIN user_profiles p USING (username)
              WHERE a.action IN ('tag', 'untag')),
last_untag AS (SELECT uid, mid, tag, max({'t': "at", 'id': action_id}) AS removed FROM acts
               WHERE action = 'untag' GROUP BY ALL),
kept AS (SELECT t.uid, t.mid, t.tag, t.timestamp FROM tags t
         WHERE NOT EXISTS (SELECT 1 FROM last_untag l
                           WHERE l.uid = t.uid AND l.mid IS NOT DISTINCT FROM t.mid
                             AND l.tag IS NOT DISTINCT FROM t.tag)),
added AS (SELECT a.uid, a.mid, a.tag, CAST(floor(epoch_us(a."at") / 1000000) AS BIGINT) AS timestamp
          FROM acts a LEFT JOIN last_untag l ON l.uid = a.uid AND l.mid IS NOT DISTINCT FROM a.mid
            AND l.tag IS NOT DISTINCT FROM a.tag
          WHERE a.action = 'tag' AND (l.removed IS NULL OR {'t': a."at", 'id': a.action_id} > l.removed))
SELECT * FROM kept UNION ALL SELECT * FROM added"""

DELETIONS_SQL = """
WITH removed AS (SELECT DISTINCT p.uid, a.mid FROM service_actions a
                 JOIN user_profiles p USING (username)
                 WHERE a.action = 'unrate' AND a.mid IS NOT NULL)
SELECT r.uid, r.mid, r.score, r.timestamp FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM removed d WHERE d.uid = r.uid AND d.mid = r.mid)"""

RATINGS_CLEANUP_SQL = f"""
WITH good AS (SELECT uid, mid, score, {SECONDS_SQL} AS seconds FROM ratings
              WHERE score BETWEEN 0.5 AND 5.0)
SELECT uid, mid, arg_max(score, {{'t': coalesce(seconds, -1), 's': score}}) AS score,
       min(seconds) AS timestamp
FROM good GROUP BY uid, mid"""

DAILY_REFRESH_SQL = f"""
WITH {EVENTS_SQL},
rated AS (SELECT e.uid, e.mid, e.score, {{'at': CAST(l.logged_at AS TIMESTAMP), 'kind': 0, 'id': e."offset"}} AS o
          FROM events e JOIN rating_log l USING ("offset")),
removed AS (SELECT p.uid, a.mid, max({{'at': CAST(a."at" AS TIMESTAMP), 'kind': 1, 'id': a.action_id}}) AS o
            FROM service_actions a JOIN user_profiles p USING (username)
            WHERE a.action = 'unrate' AND a.mid IS NOT NULL GROUP BY p.uid, a.mid),
live AS (SELECT e.uid, e.mid, arg_max(e.score, e.o) AS score
         FROM rated e LEFT JOIN removed r ON r.uid = e.uid AND r.mid = e.mid
         WHERE r.o IS NULL OR e.o > r.o GROUP BY e.uid, e.mid),
kept AS (SELECT * FROM ratings t
         WHERE NOT EXISTS (SELECT 1 FROM removed r WHERE r.uid = t.uid AND r.mid = t.mid)),
after AS (
  SELECT k.mid, coalesce(l.score, k.score) AS score
  FROM kept k LEFT JOIN live l ON l.uid = k.uid AND l.mid = k.mid
  UNION ALL
  SELECT l.mid, l.score FROM live l
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.uid = l.uid AND k.mid = l.mid)),
remaining AS (SELECT DISTINCT mid FROM movies m WHERE NOT EXISTS (
  SELECT 1 FROM service_actions a WHERE a.action = 'delete_movie' AND a.mid = m.mid))
SELECT c.mid, count(a.mid) AS count, coalesce(avg(a.score), 0.0) AS avg_score
FROM remaining c LEFT JOIN after a ON a.mid = c.mid GROUP BY c.mid"""
