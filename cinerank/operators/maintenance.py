"""Table maintenance as change batches.

Each operator takes the current table and a batch of service actions and
returns the next version of the table.  Actions apply in order of
``(at, action_id)``; rather than replaying them one by one, each operator
works out per key which actions still matter after the others (the last
removal, the creating sign-up) and applies those in one set-based pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import epoch_seconds, java_string_hash
from cinerank.streaming.parse import MAX_SCORE, MIN_SCORE, rating_events


def _order(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}at").alias("at"),
                    F.col(f"{prefix}action_id").alias("action_id"))


def pref_pieces(value: str | Column) -> Column:
    """Comma-separated genres, untrimmed, without trailing empty pieces."""
    v = F.regexp_replace(F.coalesce(F.col(value) if isinstance(value, str) else value,
                                    F.lit("")), ",+$", "")
    return F.when(v == "", F.array().cast("array<string>")).otherwise(F.split(v, ","))


def apply_user_changes(profiles: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply sign-ups and genre-preference changes.

    A sign-up of an absent username creates the profile (id from the name's
    32-bit string hash, ``first`` true, millisecond timestamp, no genres);
    a preference change of a present username appends its pieces and clears
    ``first``.  A preference change counts only after the profile exists.
    """
    acts = actions.where(F.col("action").isin("register", "pref"))
    base = profiles.select("username", "uid", "first", "timestamp", "pref_genres")
    signups = (acts.where(F.col("action") == "register")
               .join(base.select("username"), "username", "left_anti")
               .groupBy("username")
               .agg(F.min(_order()).alias("created")))
    created = signups.select(
        "username", java_string_hash("username").alias("uid"),
        F.lit(True).alias("first"),
        F.unix_millis(F.col("created.at")).alias("timestamp"),
        F.array().cast("array<string>").alias("pref_genres"),
        "created")
    current = base.withColumn("created", F.lit(None).cast(created.schema["created"].dataType)) \
        .unionByName(created)
    prefs = (acts.where(F.col("action") == "pref")
             .join(current.select("username", "created"), "username")
             .where(F.col("created").isNull() | (_order() > F.col("created")))
             .groupBy("username")
             .agg(F.array_sort(F.collect_list(F.struct(_order().alias("o"),
                                                       pref_pieces("value").alias("p"))))
                  .alias("changes")))
    added = F.flatten(F.transform("changes", lambda c: c["p"]))
    return (current.join(prefs, "username", "left")
            .select("username", "uid",
                    F.when(F.col("changes").isNotNull(), F.lit(False))
                    .otherwise(F.col("first")).alias("first"),
                    "timestamp",
                    F.when(F.col("changes").isNotNull(),
                           F.concat(F.coalesce("pref_genres",
                                               F.array().cast("array<string>")), added))
                    .otherwise(F.col("pref_genres")).alias("pref_genres")))


def _tag_actions(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    return (actions.where(F.col("action").isin("tag", "untag"))
            .join(profiles.select("username", "uid"), "username")
            .select("uid", "mid", F.col("value").alias("tag"), "action", "at", "action_id"))


def apply_tag_changes(tags: DataFrame, profiles: DataFrame,
                      actions: DataFrame) -> DataFrame:
    """Apply tag additions and removals.

    A removal deletes every current row with the same ``(uid, mid, tag)``,
    so only the last removal of a key matters: stored rows of a removed key
    go, and of its additions only those after that last removal stay.
    """
    acts = _tag_actions(actions, profiles)
    last_untag = (acts.where(F.col("action") == "untag")
                  .groupBy("uid", "mid", "tag").agg(F.max(_order()).alias("removed")))
    gone = last_untag.select(*[F.col(c).alias(f"gone_{c}") for c in ("uid", "mid", "tag")], "removed")

    def same(table: DataFrame) -> Column:
        """Equal keys; a missing movie or text equals another."""
        return ((table["uid"] == gone["gone_uid"]) & table["mid"].eqNullSafe(gone["gone_mid"])
                & table["tag"].eqNullSafe(gone["gone_tag"]))

    kept = tags.join(gone, same(tags), "left_anti")
    new = acts.where(F.col("action") == "tag")
    added = (new.join(gone, same(new), "left")
             .where(F.col("removed").isNull() | (_order() > F.col("removed")))
             .select("uid", "mid", "tag", F.unix_seconds("at").alias("timestamp")))
    return kept.select("uid", "mid", "tag", "timestamp").unionByName(added)


def append_corpus_tags(corpus: DataFrame, tags: DataFrame, profiles: DataFrame,
                       actions: DataFrame) -> DataFrame:
    """Append ``|tag`` to each movie's corpus text for every applied tag
    addition, in action order (or set it when the text is null)."""
    acts = _tag_actions(actions, profiles).where("action = 'tag' AND tag IS NOT NULL")
    per_movie = (acts.groupBy("mid")
                 .agg(F.array_sort(F.collect_list(F.struct(_order().alias("o"),
                                                           F.col("tag")))).alias("new")))
    joined = F.concat_ws("|", F.transform("new", lambda x: x["tag"]))
    return (corpus.join(per_movie, "mid", "left")
            .withColumn("tags", F.when(F.col("new").isNull(), F.col("tags"))
                        .when(F.col("tags").isNull(), joined)
                        .otherwise(F.concat_ws("|", F.col("tags"), joined)))
            .drop("new"))


def unrated_pairs(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(uid, mid)`` removed by unrate actions of known users."""
    return (actions.where((F.col("action") == "unrate") & F.col("mid").isNotNull())
            .join(profiles.select("username", "uid"), "username")
            .select("uid", "mid").distinct())


def delete_rows(table: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Remove every row whose key columns match a key row; no cascade."""
    return table.join(keys.select(*cols).distinct(), cols, "left_anti")


def deleted_movies(actions: DataFrame) -> DataFrame:
    return (actions.where((F.col("action") == "delete_movie") & F.col("mid").isNotNull())
            .select("mid").distinct())


def on_scale(score: str = "score") -> Column:
    """Whether a score is a number on the five-star scale; false for null and NaN."""
    return F.coalesce(F.col(score).between(MIN_SCORE, MAX_SCORE), F.lit(False))


def one_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per user and movie, as rating again leaves it: the latest
    score (the largest of several at that instant) at the earliest time, in
    seconds."""
    seconds = epoch_seconds("timestamp")
    return ratings.groupBy("uid", "mid").agg(
        F.max(F.struct(seconds.alias("at"), "score"))["score"].alias("score"),
        F.min(seconds).alias("timestamp"))


def apply_rating_changes(ratings: DataFrame, lines: DataFrame, profiles: DataFrame,
                         actions: DataFrame) -> DataFrame:
    """Apply the log's rating events and the service's unrate actions.

    Both apply in order of their instant, events first, then by offset or
    action id.  An event sets the score of its pair's rows or adds one; an
    unrate removes them.  So stored rows of an unrated pair go, and only the
    events after its last unrate count.  Applying the same changes again
    alters nothing.
    """
    # The parser passes the offset through: it takes the instant along.
    events = rating_events(lines.select(
        F.struct(F.col("logged_at").alias("at"), F.lit(0).alias("kind"), F.col("offset").alias("id"))
        .alias("offset"), "value"))
    events = events.select(F.col("uid").cast("long"), F.col("mid").cast("long"), "score",
                           "timestamp", F.col("offset").alias("o"))
    removed = (actions.where((F.col("action") == "unrate") & F.col("mid").isNotNull())
               .join(profiles.select("username", "uid"), "username")
               .groupBy("uid", "mid")
               .agg(F.max(F.struct("at", F.lit(1).alias("kind"), F.col("action_id").alias("id")))
                    .alias("removed")))
    rated = (events.join(removed, ["uid", "mid"], "left")
             .where(F.col("removed").isNull() | (F.col("o") > F.col("removed")))
             .groupBy("uid", "mid")
             .agg(F.min_by("timestamp", "o").alias("first_at"), F.max_by("score", "o").alias("last")))
    kept = delete_rows(ratings, removed, ["uid", "mid"])
    return merge_scores(kept, rated)


def merge_scores(ratings: DataFrame, rated: DataFrame) -> DataFrame:
    """``ratings`` after new scores ``(uid, mid, first_at, last)``, one row a
    pair: all stored rows of a pair take its last score and keep their time;
    a pair that is not stored gets a row from its first time."""
    changed = ratings.join(rated, ["uid", "mid"], "left").select(
        "uid", "mid", F.coalesce("last", "score").alias("score"), "timestamp")
    added = rated.join(ratings.select("uid", "mid"), ["uid", "mid"], "left_anti").select(
        "uid", "mid", F.col("last").alias("score"), F.col("first_at").alias("timestamp"))
    return changed.unionByName(added)
