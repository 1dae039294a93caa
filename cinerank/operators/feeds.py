"""Blended feeds: weighted unions of ranked lists, and the genre fallback
for users whose feed is empty.

All operators work on a table of requests ``(request_id, uid, anchor, num)``
and long-form lists, so a million requests are one plan rather than a
million lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import epoch_seconds, first_word
from cinerank.functions.ranking import rank_within, top_by_score
from cinerank.session import materialize

# Blend weights of the item-similarity, more-like-this and live lists.
HYBRID_WEIGHTS = {"item": 0.3, "content": 0.3, "live": 0.4}
SOURCE_ORDER = {"item": 0, "content": 1, "live": 2}


def latest_rated(ratings: DataFrame, uids: DataFrame) -> DataFrame:
    """Each user's most recently rated movie (millisecond instants
    normalised; ties to the larger mid), for the given users only."""
    return (ratings.join(uids.select("uid").distinct(), "uid", "left_semi")
            .groupBy("uid")
            .agg(F.max_by("mid", F.struct(epoch_seconds("timestamp"), F.col("mid")))
                 .alias("latest_mid")))


def with_anchors(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests with ``anchor``: the requested anchor movie, else the user's
    latest rated movie; requests with neither are dropped."""
    # Written, so that a short list of users is broadcast to the ratings.
    open_ = materialize(requests.where(F.col("anchor_mid").isNull()).select("uid").distinct(), "users_without_anchor")
    latest = latest_rated(ratings, open_)
    return (requests.join(latest, "uid", "left")
            .withColumn("anchor", F.coalesce("anchor_mid", "latest_mid"))
            .where(F.col("anchor").isNotNull())
            .drop("latest_mid"))


def _cut(requests: DataFrame, lists: DataFrame, list_key: str, req_key: str,
         source: str) -> DataFrame:
    """The first ``num`` entries of each request's list.

    Each key's list is ranked once however many requests read it.
    """
    wanted = requests.select(F.col(req_key).alias(list_key)).distinct()
    ranked = top_by_score(lists.join(wanted, list_key, "left_semi")
                          .withColumnRenamed(list_key, req_key), [req_key],
                          rank_col="pos")
    return (requests.select("request_id", req_key, "num").join(ranked, req_key)
            .where(F.col("pos") <= F.col("num"))
            .select("request_id", "mid", "score", F.lit(source).alias("source"), "num"))


def list_entries(requests: DataFrame, item_lists: DataFrame, content_lists: DataFrame,
                 live_lists: DataFrame) -> DataFrame:
    """What each of the three lists offers a request before weighting:
    ``(request_id, mid, score, source, num)``."""
    item_key, content_key = item_lists.columns[0], content_lists.columns[0]
    return (_cut(requests, item_lists, item_key, "anchor", "item")
            .unionByName(_cut(requests, content_lists, content_key, "anchor", "content"))
            .unionByName(_cut(requests, live_lists, "uid", "uid", "live")))


def by_source(values: dict[str, float] | dict[str, int] | dict[str, Column]) -> Column:
    """The value that belongs to a row's ``source``."""
    pairs = [x for source, value in values.items()
             for x in (F.lit(source), value if isinstance(value, Column) else F.lit(value))]
    return F.create_map(*pairs)[F.col("source")]


def hybrid(requests: DataFrame, item_lists: DataFrame, content_lists: DataFrame,
           live_lists: DataFrame, combine: str = "union") -> DataFrame:
    """Blend three ranked lists per request.

    ``requests``: ``(request_id, uid, anchor, num)``.  ``item_lists`` and
    ``content_lists`` are keyed by movie ``(key, mid, score)`` -- the key is
    their first column -- and read at the anchor; ``live_lists`` is keyed by uid.  Each list is cut to ``num``,
    weighted 0.3 / 0.3 / 0.4 and concatenated.  With ``combine="union"`` a
    movie in two lists takes two slots (ties by mid, then source order);
    with ``combine="sum"`` its weighted scores are added into one slot.
    """
    parts = (list_entries(requests, item_lists, content_lists, live_lists)
             .withColumn("score", F.col("score") * by_source(HYBRID_WEIGHTS)))
    if combine == "sum":
        summed = parts.groupBy("request_id", "mid").agg(
            F.sum("score").alias("score"), F.first("num").alias("num"),
            F.count_distinct("source").cast("int").alias("sources"))
        ranked = rank_within(summed, ["request_id"],
                             [F.col("score").desc(), F.col("mid").asc()])
        return (ranked.where(F.col("rank") <= F.col("num"))
                .select("request_id", F.col("rank").cast("int"), "mid", "score",
                        "sources"))
    ranked = rank_within(parts, ["request_id"],
                         [F.col("score").desc(), F.col("mid").asc(),
                          by_source(SOURCE_ORDER).asc()])
    return (ranked.where(F.col("rank") <= F.col("num"))
            .select("request_id", F.col("rank").cast("int"), "mid", "score", "source"))


def weightings(total: int = 10) -> list[tuple[int, int, int]]:
    """All (item, content, live) weights in whole parts of ``total``."""
    return [(item, content, total - item - content)
            for item in range(total + 1) for content in range(total + 1 - item)]


def blend_hits(entries: DataFrame, wanted: DataFrame, total: int = 10) -> DataFrame:
    """``(item, content, live, hits)``: for every weighting of the three lists,
    how many ``wanted`` movies ``(request_id, mid)`` its pages show.

    ``entries`` come from ``list_entries``.  A list without weight is left
    out.  Only requests whose lists hold a wanted movie are blended anew, as
    no weighting finds one for the others.
    """
    spark = entries.sparkSession
    found = entries.select("request_id", "mid").join(wanted, ["request_id", "mid"], "left_semi").distinct()
    offered = (entries.join(found.select("request_id").distinct(), "request_id", "left_semi")
               .join(found.withColumn("hit", F.lit(True)), ["request_id", "mid"], "left"))
    names = ["item", "content", "live"]
    every = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, w, strict=True)]) for w in weightings(total)])
    weight = by_source({n: F.col(n) for n in names})
    blended = (offered.select("*", F.inline(every)).where(weight > 0)
               .withColumn("score", F.col("score") * (weight / total)))
    pages = rank_within(blended, ["request_id", *names],
                        [F.col("score").desc(), F.col("mid").asc(), by_source(SOURCE_ORDER).asc()])
    hits = (pages.where(F.col("hit") & (F.col("rank") <= F.col("num"))).select("request_id", "mid", *names).distinct()
            .groupBy(*names).agg(F.count(F.lit(1)).alias("hits")))
    return (spark.createDataFrame(weightings(total), "item int, content int, live int").join(hits, names, "left")
            .select(*names, F.coalesce("hits", F.lit(0)).alias("hits")))


def cold_start(requests: DataFrame, genre_tops: DataFrame, seed: int = 0) -> DataFrame:
    """Genre fallback lists.

    ``requests``: ``(request_id, uid, pref_genres, num)``.  The user's
    preferred genre at ``pmod(uid + seed, size)`` is cut at its first space
    and must equal a leaderboard genre exactly; the first ``num`` of that
    leaderboard are returned.  Users without preferences get nothing.
    """
    prefs = F.coalesce("pref_genres", F.array().cast("array<string>"))
    size = F.size(prefs)
    pick = F.get(prefs, F.pmod(F.col("uid") + F.lit(seed), F.greatest(size, F.lit(1)))
                 .cast("int"))
    chosen = (requests.where(size > 0)
              .select("request_id", "num", first_word(pick).alias("genres")))
    return (chosen.join(genre_tops, "genres")
            .where(F.col("rank") <= F.col("num"))
            .select("request_id", "genres", "mid", "score", F.col("rank").cast("int")))
