"""Jobs that look back at recommendations: what users rated after the feeds had
shown it, which blend of lists would have served them best, and the liked movie
behind each stored recommendation."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalogue as cat
from cinerank.operators import feeds, outcomes
from cinerank.operators import maintenance as mt
from cinerank.plans.common import CATALOGUE_SQL, KNOWN_REQUESTS_SQL, known_requests, load
from cinerank.plans.feeds import GUESS_FEED_SQL, HYBRID_PARTS_SQL, WISH_FEED_SQL, blended_lists, guess_feed, wish_feed
from cinerank.plans.live import EVENTS_SQL
from cinerank.plans.maintenance import RATINGS_CLEANUP_SQL
from cinerank.session import materialize, work_path
from cinerank.sources.tables import write_table


def recommendation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """'Because you liked': for each stored recommendation the most similar
    movie to which the user gave more than three stars."""
    lists, ratings, neighbours, movies = load(spark, root, "user_lists", "ratings", "movie_neighbours", "movies")
    liked = mt.one_rating_per_pair(ratings.where(mt.on_scale())).where("score > 3")
    names = cat.catalogue(movies).select(F.col("mid").alias("because_mid"), F.col("name").alias("because_name"))
    return (outcomes.reasons(lists, liked, neighbours).join(names, "because_mid", "left")
            .select("uid", "mid", "because_mid", "similarity", "because_name"))


def feed_outcomes_job(spark: SparkSession, root: str, window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per feed and day: requests, empty pages, movies shown, and how many of
    those their users rated within ``window``."""
    (lines,) = load(spark, root, "rating_log")
    requests = known_requests(spark, root).where(F.col("feed").isin("guess", "wish"))
    pages = guess_feed(spark, root).select("request_id", "mid").unionByName(wish_feed(spark, root).select("request_id", "mid"))
    # Read for the pages' lengths and for their ratings.
    return outcomes.feed_outcomes(requests.select("request_id", "feed", "uid", "requested_at"), materialize(pages, "pages"),
                                  outcomes.timed_events(lines), window)


def blend_tuning_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many movies the guess pages would have shown that their users rated
    afterwards, for each weighting of the three lists in tenths.

    The best weighting (ties to the larger live, then item weight) is marked,
    and written under ``out`` with its hits.
    """
    out = out or work_path(spark, "blend_tuning")
    movies, lines = load(spark, root, "movies", "rating_log")
    requests = known_requests(spark, root)
    # Read to find the wanted movies and to blend the lists that hold some.
    entries = materialize(feeds.list_entries(*blended_lists(spark, root, requests)), "list_entries")
    offered = entries.select("request_id", "mid").distinct().join(requests.select("request_id", "uid", "requested_at"), "request_id")
    wanted = outcomes.rated_later(offered.join(cat.catalogue_mids(movies), "mid", "left_semi"), outcomes.timed_events(lines))
    write_table(feeds.blend_hits(entries, wanted), os.path.join(out, "weightings"))
    hits = spark.read.parquet(os.path.join(out, "weightings"))
    best = hits.orderBy(F.desc("hits"), F.desc("live"), F.desc("item")).limit(1)
    write_table(best, os.path.join(out, "best"))
    return (hits.join(F.broadcast(best.drop("hits").withColumn("is_best", F.lit(True))), ["item", "content", "live"], "left")
            .withColumn("is_best", F.coalesce("is_best", F.lit(False))))


# Result SQL (DuckDB).

RECOMMENDATION_REASONS_SQL = f"""WITH {CATALOGUE_SQL},
liked AS (SELECT uid, mid FROM ({RATINGS_CLEANUP_SQL}) WHERE score > 3),
recs AS (SELECT DISTINCT uid, rec.mid AS mid FROM (SELECT uid, unnest(recs) AS rec FROM user_lists)
         WHERE rec.mid IS NOT NULL),
near AS (SELECT mid, rec.mid AS other, max(rec.score) AS score
         FROM (SELECT mid, unnest(recs) AS rec FROM movie_neighbours)
         WHERE rec.mid <> mid AND rec.score > 0.7 AND NOT isnan(rec.score) GROUP BY ALL),
found AS (SELECT r.uid, r.mid, n.other, n.score,
                 row_number() OVER (PARTITION BY r.uid, r.mid ORDER BY n.score DESC, n.other) AS pos
          FROM recs r JOIN near n ON n.mid = r.mid JOIN liked l ON l.uid = r.uid AND l.mid = n.other)
SELECT r.uid, r.mid, f.other AS because_mid, f.score AS similarity, c.name AS because_name
FROM recs r LEFT JOIN found f ON f.uid = r.uid AND f.mid = r.mid AND f.pos = 1
LEFT JOIN catalogue c ON c.mid = f.other"""

FEED_OUTCOMES_SQL = f"""WITH {KNOWN_REQUESTS_SQL}, {EVENTS_SQL},
timed AS (SELECT e.uid, e.mid, l.logged_at FROM events e JOIN rating_log l USING ("offset")),
pages AS (SELECT request_id, mid FROM ({GUESS_FEED_SQL}) UNION ALL SELECT request_id, mid FROM ({WISH_FEED_SQL})),
shown AS (SELECT k.request_id, count(*) AS shown, count_if(EXISTS (
            SELECT 1 FROM timed t WHERE t.uid = k.uid AND t.mid = p.mid AND t.logged_at > k.requested_at
            AND t.logged_at <= k.requested_at + INTERVAL 7 DAY)) AS rated
          FROM known k JOIN pages p USING (request_id) GROUP BY k.request_id)
SELECT k.feed, DATE '1970-01-01' + CAST(floor(epoch(k.requested_at) / 86400) AS INTEGER) AS day,
       count(*) AS requests, count_if(s.shown IS NULL) AS empty,
       CAST(coalesce(sum(s.shown), 0) AS BIGINT) AS shown, CAST(coalesce(sum(s.rated), 0) AS BIGINT) AS rated
FROM known k LEFT JOIN shown s USING (request_id) WHERE k.feed IN ('guess', 'wish') GROUP BY ALL"""

BLEND_TUNING_SQL = f"""WITH {HYBRID_PARTS_SQL}, {EVENTS_SQL},
timed AS (SELECT e.uid, e.mid, l.logged_at FROM events e JOIN rating_log l USING ("offset")),
blends AS (SELECT CAST(i AS INTEGER) AS item, CAST(c AS INTEGER) AS content, CAST(10 - i - c AS INTEGER) AS live
      FROM range(11) a(i) CROSS JOIN range(11) b(c) WHERE i + c <= 10),
entries AS (
  SELECT r.request_id, l.mid, l.score, 0 AS so, r.num FROM reqs r JOIN item_l l ON l.key = r.anchor AND l.pos <= r.num
  UNION ALL
  SELECT r.request_id, l.mid, l.score, 1, r.num FROM reqs r JOIN content_l l ON l.key = r.anchor AND l.pos <= r.num
  UNION ALL
  SELECT r.request_id, l.mid, l.score, 2, r.num FROM reqs r JOIN live_l l ON l.key = r.uid AND l.pos <= r.num),
weighted AS (SELECT e.*, b.*, [b.item, b.content, b.live][so + 1] AS weight FROM entries e CROSS JOIN blends b),
paged AS (SELECT *, row_number() OVER (PARTITION BY request_id, item, content, live
                                       ORDER BY score * (weight / 10) DESC, mid, so) AS rank
          FROM weighted WHERE weight > 0),
found AS (SELECT DISTINCT p.item, p.content, p.live, p.request_id, p.mid
          FROM paged p JOIN known k USING (request_id) JOIN timed t ON t.uid = k.uid AND t.mid = p.mid
          WHERE p.rank <= p.num AND t.logged_at > k.requested_at AND p.mid IN (SELECT mid FROM movies)),
hits AS (SELECT b.*, count(f.mid) AS hits FROM blends b LEFT JOIN found f USING (item, content, live) GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY hits DESC, live DESC, item DESC) = 1 AS is_best FROM hits"""
