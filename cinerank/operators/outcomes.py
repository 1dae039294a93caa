"""What became of recommendations: movies that users rated after they were
shown, and why a movie was recommended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import utc_date
from cinerank.functions.ranking import explode_recs
from cinerank.streaming.parse import marked_payloads, parse_events, valid_events


def timed_events(lines: DataFrame) -> DataFrame:
    """Valid rating events of a log table with the instant they were logged."""
    events = valid_events(parse_events(marked_payloads(lines, "logged_at"), "logged_at"), "logged_at")
    return events.select(F.col("uid").cast("long"), F.col("mid").cast("long"), "logged_at")


def rated_later(shown: DataFrame, events: DataFrame, window: dt.timedelta | None = None) -> DataFrame:
    """Rows of ``shown (uid, mid, requested_at, ...)`` whose movie the user rated
    after the request, by at most ``window`` if one is given.

    A semi-join: several events on one movie keep its row once.
    """
    e = events.select(F.col("uid").alias("_uid"), F.col("mid").alias("_mid"), "logged_at")
    later = (F.col("uid") == F.col("_uid")) & (F.col("mid") == F.col("_mid")) & (F.col("logged_at") > F.col("requested_at"))
    if window is not None:
        later &= F.col("logged_at") <= F.col("requested_at") + F.lit(window)
    return shown.join(e, later, "left_semi")


def feed_outcomes(requests: DataFrame, pages: DataFrame, events: DataFrame, window: dt.timedelta) -> DataFrame:
    """Per feed and UTC day of ``requests (request_id, feed, uid, requested_at)``:
    their number, how many had an empty page, how many movies the ``pages
    (request_id, mid)`` showed, and how many of those were rated in time."""
    shown = requests.join(pages, "request_id")
    rated = rated_later(shown, events, window).groupBy("request_id").agg(F.count(F.lit(1)).alias("rated"))
    lengths = pages.groupBy("request_id").agg(F.count(F.lit(1)).alias("shown"))
    return (requests.join(lengths, "request_id", "left").join(rated, "request_id", "left")
            .groupBy("feed", utc_date(F.unix_seconds("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("shown").isNull()).alias("empty"),
                 F.coalesce(F.sum("shown"), F.lit(0)).alias("shown"), F.coalesce(F.sum("rated"), F.lit(0)).alias("rated")))


def reasons(lists: DataFrame, liked: DataFrame, neighbours: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """``(uid, mid, because_mid, similarity)``: for each movie in a user's stored
    lists the most similar movie that the user liked.

    ``liked`` holds ``(uid, mid)`` once each.  Similarity is that of the
    recommended movie's own neighbour list, above ``min_similarity``; ties go
    to the smaller mid, and a movie without a reason keeps its row.
    """
    recs = explode_recs(lists, "uid").select("uid", "mid").distinct()
    near = explode_recs(neighbours.withColumnRenamed("mid", "src_mid"), "src_mid")
    near = (near.where((F.col("score") > min_similarity) & ~F.isnan("score") & (F.col("mid") != F.col("src_mid")))
            .groupBy("src_mid", "mid").agg(F.max("score").alias("similarity"))
            .select(F.col("src_mid").alias("mid"), F.col("mid").alias("because_mid"), "similarity"))
    best = F.max_by(F.struct("because_mid", "similarity"), F.struct(F.col("similarity"), -F.col("because_mid")))
    found = (recs.join(near, "mid").join(liked.select("uid", F.col("mid").alias("because_mid")), ["uid", "because_mid"])
             .groupBy("uid", "mid").agg(best.alias("b")).select("uid", "mid", "b.*"))
    return recs.join(found, ["uid", "mid"], "left")
