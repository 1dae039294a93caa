"""Catalogue lookups and joins: one entry per movie, requests resolved to
users, mean ratings, tag lists and hydration of ranked ids into movie rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.sources.tables import MOVIE_FIELDS


def catalogue(movies: DataFrame) -> DataFrame:
    """One entry per ``mid``: where a mid's rows differ, each field takes its
    greatest non-null value (binary string order is code-point order).

    A partial aggregate per partition removes repeats before the shuffle.
    """
    return movies.groupBy("mid").agg(*[F.max(f).alias(f) for f in MOVIE_FIELDS])


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]


def stripped(text: str | Column) -> Column:
    """``text`` without spaces, tabs and line breaks at its ends."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\r\n"))


def day_of(text: Column) -> Column:
    """The date in ``March 3, 2004`` or ``2004-03-03``; null for other texts
    and impossible dates."""
    written = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.regexp_extract(text, written, 1)))
    iso = F.when(text.rlike(written), F.concat_ws(
        "-", F.regexp_extract(text, written, 3), F.lpad(month.cast("string"), 2, "0"),
        F.lpad(F.regexp_extract(text, written, 2), 2, "0"))).otherwise(text)
    return F.when(iso.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~iso.startswith("0000"), iso.try_cast("date"))


def pieces_of(text: str) -> Column:
    """The pieces of ``text`` between ``|``, stripped, in order; empty ones and
    those that repeat an earlier one in another case are dropped."""
    pieces = F.filter(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), r"\|"), stripped), lambda x: x != "")
    lowered = F.transform(pieces, F.lower)
    return F.filter(pieces, lambda x, i: F.array_position(lowered, F.lower(x)) == i + 1)


def typed_catalogue(catalog: DataFrame) -> DataFrame:
    """Catalogue entries with dates, numbers and lists in place of texts, and
    ``unread``: the fields whose text is not empty but could not be read."""
    issue, length, year = stripped("issue"), stripped("timelong"), stripped("shoot")
    typed = catalog.select(
        "mid", stripped("name").alias("name"), day_of(issue).alias("released"),
        F.regexp_extract(length, "^([0-9]+) minutes$", 1).try_cast("int").alias("minutes"),
        F.when(year.rlike("^[0-9]{4}$"), year.try_cast("int")).alias("year"),
        pieces_of("language").alias("languages"), F.transform(pieces_of("genres"), F.lower).alias("genres"),
        pieces_of("actors").alias("actors"), pieces_of("directors").alias("directors"),
        issue.alias("_issue"), length.alias("_timelong"), year.alias("_shoot"))
    failed = [F.when((F.col(f"_{field}") != "") & F.col(value).isNull(), F.lit(field))
              for field, value in (("issue", "released"), ("timelong", "minutes"), ("shoot", "year"))]
    return typed.withColumn("unread", F.array_compact(F.array(*failed))).drop("_issue", "_timelong", "_shoot")


def catalogue_mids(movies: DataFrame) -> DataFrame:
    return movies.select("mid").where(F.col("mid").isNotNull()).distinct()


def requested_mids(feed_requests: DataFrame) -> DataFrame:
    """Distinct non-null anchor movies of the feed requests."""
    return (feed_requests.where(F.col("anchor_mid").isNotNull())
            .select(F.col("anchor_mid").alias("mid")).distinct())


def resolve_requests(requests: DataFrame, profiles: DataFrame,
                     profile_cols: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Attach the profile whose username equals the request's exactly.

    Usernames are unique in the profile table, so a heavy requester only
    skews the request side, which adaptive execution splits.
    """
    return requests.join(profiles.select("username", *profile_cols),
                         "username", "inner")


def resolve_uids(profiles: DataFrame, uids: DataFrame) -> DataFrame:
    """The profile behind each distinct ``uid``, with an existence flag.

    Usernames can share a uid; then the profile that registered first counts,
    ties by username.
    """
    first = F.min_by(F.struct("username", "first", "pref_genres"), F.struct("timestamp", "username"))
    found = profiles.groupBy("uid").agg(first.alias("p"))
    return (uids.select("uid").distinct().join(found, "uid", "left")
            .select("uid", F.col("p").isNotNull().alias("found"), "p.username", "p.first",
                    "p.pref_genres"))


def tag_popularity(tags: DataFrame) -> DataFrame:
    """Distinct users per movie and tag, after outer white space is removed
    and case folded; blank tags are left out."""
    clean = F.lower(F.regexp_replace("tag", r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return (tags.select("mid", clean.alias("tag"), "uid").where("tag <> ''")
            .groupBy("mid", "tag").agg(F.countDistinct("uid").alias("users")))


def resolve_users(profiles: DataFrame, usernames: DataFrame) -> DataFrame:
    """Profiles for each distinct username, with an existence flag."""
    names = usernames.select("username").distinct()
    found = profiles.select("username", "uid", "first", "pref_genres",
                            F.lit(True).alias("found"))
    return (names.join(found, "username", "left")
            .select("username", F.coalesce("found", F.lit(False)).alias("found"),
                    "uid", "first", "pref_genres"))


def mean_scores(ratings: DataFrame, mids: DataFrame | None = None,
                name: str = "avg") -> DataFrame:
    """Mean score per movie, optionally only for the movies in ``mids``.

    Averages come first, so the shuffle carries one partial row per movie and
    input partition, however many ratings a movie has.  Where the wanted set
    is small enough to broadcast, the optimizer moves it below the aggregate.
    """
    means = ratings.groupBy("mid").agg(F.avg("score").alias(name))
    return means if mids is None else means.join(mids.select("mid").distinct(), "mid", "left_semi")


def movie_details(catalog: DataFrame, ratings: DataFrame,
                  mids: DataFrame) -> DataFrame:
    """Requested movies present in the catalogue with their mean rating
    (0.0 when unrated)."""
    wanted = catalog.join(mids.select("mid").distinct(), "mid", "left_semi")
    means = mean_scores(ratings, wanted.select("mid"))
    return (wanted.join(means, "mid", "left")
            .select("mid", "name", "descri", "genres", "issue",
                    F.coalesce("avg", F.lit(0.0)).alias("score")))


def movie_info(catalog: DataFrame, ratings: DataFrame, tags: DataFrame,
               mids: DataFrame) -> DataFrame:
    """Detail page rows: catalogue fields, mean rating and all tag texts
    (repeats kept, code-point sorted, empty when none)."""
    wanted = catalog.join(mids.select("mid").distinct(), "mid", "left_semi")
    keys = wanted.select("mid")
    means = mean_scores(ratings, keys)
    tag_lists = (tags.join(keys, "mid", "left_semi").groupBy("mid")
                 .agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    return (wanted.join(means, "mid", "left").join(tag_lists, "mid", "left")
            .select("mid", "name", "genres", "issue",
                    F.coalesce("avg", F.lit(0.0)).alias("score"),
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags")))


def find_ratings(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each distinct ``(uid, mid)`` pair: whether it is rated and the
    score of its latest rating (ties to the larger score)."""
    from cinerank.functions.columns import epoch_seconds
    keys = pairs.select("uid", "mid").distinct()
    latest = (ratings.join(keys, ["uid", "mid"], "left_semi")
              .groupBy("uid", "mid")
              .agg(F.max_by("score", F.struct(epoch_seconds("timestamp"),
                                               F.col("score"))).alias("score"),
                   F.lit(True).alias("found")))
    return (keys.join(latest, ["uid", "mid"], "left")
            .select("uid", "mid", F.coalesce("found", F.lit(False)).alias("found"),
                    "score"))


def movie_tags(tags: DataFrame, mids: DataFrame) -> DataFrame:
    """Every tag row of the given movies, unchanged, repeats kept."""
    return (tags.join(mids.select("mid").distinct(), "mid", "left_semi")
            .select("mid", "uid", "tag", "timestamp"))


def user_movie_tags(tags: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every tag row whose ``(uid, mid)`` is one of the pairs."""
    return (tags.join(pairs.select("uid", "mid").distinct(),
                      ["uid", "mid"], "left_semi")
            .select("uid", "mid", "tag", "timestamp"))


def user_rated_movies(ratings: DataFrame, catalog: DataFrame,
                      uids: DataFrame) -> DataFrame:
    """Each rating of the given users on a catalogue movie, with its name and
    the user's own score; repeated ratings stay repeated."""
    mine = ratings.join(uids.select("uid").distinct(), "uid", "left_semi")
    return (mine.join(catalog.select("mid", "name"), "mid", "inner")
            .select("uid", "mid", "name", "score"))


def movie_tag_sets(tags: DataFrame) -> DataFrame:
    """Each movie's distinct tags, exactly as stored, code-point sorted and
    joined with ``|``."""
    return (tags.select("mid", "tag").distinct().groupBy("mid")
            .agg(F.concat_ws("|", F.array_sort(F.collect_list("tag"))).alias("tags")))


def search_corpus(catalog: DataFrame, tags: DataFrame) -> DataFrame:
    """The catalogue left-joined to its tag sets; ``tags`` null when none."""
    sets = movie_tag_sets(tags.join(catalog.select("mid"), "mid", "left_semi"))
    return catalog.join(sets, "mid", "left")


def hydrate(entries: DataFrame, keys: list[str], catalog: DataFrame,
            ratings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Turn ranked ids into movie rows.

    ``entries`` holds ``keys + [mid, rank, score] + extra``.  Per key and mid
    the entry with the smallest rank wins (ties to the larger score); ids
    outside the catalogue drop out; ``avg_score`` is the mean rating, 0.0
    when unrated.
    """
    # By movie first: dealt so, the entries need not be moved again to find
    # the best of each key and to meet the means.
    named = (entries.join(catalog.select("mid", "name"), "mid", "inner").groupBy(*keys, "mid")
             .agg(F.min_by(F.struct(F.col("rank"), F.col("score"), *[F.col(c) for c in extra], F.col("name")),
                           F.struct(F.col("rank"), -F.col("score"))).alias("e"))
             .select(*keys, "mid", "e.*"))
    means = mean_scores(ratings, named.select("mid"), "avg_score")
    return (named.join(means, "mid", "left")
            .withColumn("avg_score", F.coalesce("avg_score", F.lit(0.0)))
            .withColumnRenamed("score", "rec_score"))
