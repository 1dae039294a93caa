"""Loading: a raw delivery of text lines into typed base tables, or merged into
the stored ones, with malformed lines quarantined rather than failing the load;
and the catalogue's texts turned into dates, numbers and lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalogue as cat
from cinerank.operators.maintenance import delete_rows, merge_scores
from cinerank.plans.common import CATALOGUE_SQL, load
from cinerank.session import work_path
from cinerank.sources import landing
from cinerank.sources.tables import table_path, write_table


def load_base_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the delivery into typed movies, ratings and tags tables.

    Writes, under ``out`` (by default a fresh folder under the shared
    checkpoint folder): the three typed tables (replacing earlier versions),
    the quarantine of rejected lines, each movie's tag set and the search
    corpus.  The parsed lines are written once and every output reads them
    back, so the text is split only once.  Returns per-file counts.
    """
    out = out or work_path(spark, "load_base_tables")
    (lines,) = load(spark, root, "landing_lines")
    parsed_path = os.path.join(out, "_parsed")
    landing.parse_lines(lines).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    write_table(landing.typed_movies(parsed), os.path.join(out, "movies"), cluster_by=["mid"])
    write_table(landing.typed_ratings(parsed), os.path.join(out, "ratings"),
                cluster_by=["uid", "mid"])
    write_table(landing.typed_tags(parsed), os.path.join(out, "tags"), cluster_by=["mid"])
    write_table(landing.rejects(parsed), os.path.join(out, "quarantine"))
    tags = spark.read.parquet(os.path.join(out, "tags"))
    movies = spark.read.parquet(os.path.join(out, "movies"))
    write_table(cat.movie_tag_sets(tags), os.path.join(out, "movie_tag_sets"),
                cluster_by=["mid"])
    write_table(cat.search_corpus(cat.catalogue(movies), tags), os.path.join(out, "corpus"),
                cluster_by=["mid"])
    return landing.load_report(parsed)


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line that cannot be loaded, with file and position."""
    (lines,) = load(spark, root, "landing_lines")
    return landing.rejects(landing.parse_lines(lines))


def delivery_merge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge a delivery into the stored movies, ratings and tags.

    A delivered movie replaces all stored rows of its id, a delivered rating
    sets its pair's score or adds a row, and a tag is added unless it is
    stored already; the last line of a key wins.  So the same delivery merged
    again changes nothing.  Writes the three tables, the quarantine of
    rejected lines and the search corpus under ``out``; returns each movie's
    number of ratings, mean score (0 if it has none) and number of tags.
    """
    out = out or work_path(spark, "delivery_merge")
    lines, movies, ratings, tags = load(spark, root, "landing_lines", "movies", "ratings", "tags")
    landing.parse_lines(lines).write.mode("overwrite").parquet(os.path.join(out, "_parsed"))
    parsed = spark.read.parquet(os.path.join(out, "_parsed"))
    write_table(landing.rejects(parsed), os.path.join(out, "quarantine"))

    delivered = landing.typed_movies(parsed, "line_id")
    latest = (delivered.groupBy("mid").agg(F.max_by(F.struct(*movies.columns), "line_id").alias("m")).select("m.*"))
    write_table(delete_rows(movies, latest, ["mid"]).unionByName(latest), table_path(out, "movies"), cluster_by=["mid"])
    rated = landing.typed_ratings(parsed, "line_id").groupBy("uid", "mid").agg(
        F.min_by("timestamp", "line_id").alias("first_at"), F.max_by("score", "line_id").alias("last"))
    write_table(merge_scores(ratings, rated), table_path(out, "ratings"), cluster_by=["uid", "mid"])
    tagged = landing.typed_tags(parsed).distinct()
    write_table(tags.unionByName(delete_rows(tagged, tags, tags.columns)), table_path(out, "tags"), cluster_by=["mid"])

    movies, ratings, tags = load(spark, out, "movies", "ratings", "tags")
    catalogue = cat.catalogue(movies)
    write_table(cat.search_corpus(catalogue, tags), os.path.join(out, "corpus"), cluster_by=["mid"])
    scores = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("rating_count"), F.avg("score").alias("avg_score"))
    tag_counts = tags.groupBy("mid").agg(F.count(F.lit(1)).alias("tag_count"))
    return (catalogue.join(scores, "mid", "left").join(tag_counts, "mid", "left")
            .select("mid", "name", F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
                    F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
                    F.coalesce("tag_count", F.lit(0)).alias("tag_count")))


def catalogue_cleanup_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalogue in typed form: one row per movie with a release date, a
    length in minutes, a year, and lists of languages, genres and people.

    Writes it under ``out``, clustered by movie, with a report that counts
    per field the texts that could not be read.
    """
    out = out or work_path(spark, "catalogue_cleanup")
    (movies,) = load(spark, root, "movies")
    typed = cat.typed_catalogue(cat.catalogue(movies))
    write_table(typed, os.path.join(out, "typed"), cluster_by=["mid"])
    typed = spark.read.parquet(os.path.join(out, "typed"))
    write_table(typed.select(F.explode("unread").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("unread")),
                os.path.join(out, "report"))
    return typed.drop("unread")


# Result SQL (DuckDB).

_PARSED_SQL = r"""
cleaned AS (SELECT line_id, file, line,
                   regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS c
            FROM landing_lines),
split AS (SELECT line_id, file, line,
                 list_transform(string_split(c, CASE WHEN file = 'movies' THEN '^' ELSE ',' END),
                                lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
          FROM cleaned),
parsed AS (SELECT line_id, file, line, coalesce(CASE
    WHEN file = 'movies' THEN len(f) = 10 AND regexp_matches(f[1], '^[+-]?[0-9]+$')
         AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    WHEN file IN ('ratings', 'tags') THEN len(f) = 4
         AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
         AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
         AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
         AND (file = 'tags' OR (regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(f[3] AS DOUBLE))))
    ELSE false END, false) AS ok
  FROM split)"""

LOAD_BASE_TABLES_SQL = f"""WITH {_PARSED_SQL}
SELECT file, count(*) AS lines, count_if(ok) AS loaded, count_if(NOT ok) AS rejected
FROM parsed GROUP BY file"""

LANDING_REJECTS_SQL = f"""WITH {_PARSED_SQL}
SELECT line_id, file, line FROM parsed WHERE NOT ok"""

DELIVERY_MERGE_SQL = f"""WITH {_PARSED_SQL},
loaded AS (SELECT * FROM parsed JOIN split USING (line_id) WHERE ok),
new_movies AS (SELECT CAST(f[1] AS BIGINT) AS mid, arg_max(f[2], line_id) AS name
               FROM loaded WHERE loaded.file = 'movies' GROUP BY 1),
names AS (SELECT mid, name FROM new_movies UNION ALL
          SELECT mid, max(name) FROM movies WHERE mid NOT IN (SELECT mid FROM new_movies) GROUP BY mid),
new_ratings AS (SELECT CAST(f[1] AS BIGINT) AS uid, CAST(f[2] AS BIGINT) AS mid,
                       arg_max(CAST(f[3] AS DOUBLE), line_id) AS last
                FROM loaded WHERE loaded.file = 'ratings' GROUP BY 1, 2),
scores AS (SELECT r.mid, coalesce(n.last, r.score) AS score
           FROM ratings r LEFT JOIN new_ratings n ON n.uid = r.uid AND n.mid = r.mid
           UNION ALL SELECT mid, last FROM new_ratings n
           WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = n.uid AND r.mid = n.mid)),
new_tags AS (SELECT DISTINCT CAST(f[1] AS BIGINT) AS uid, CAST(f[2] AS BIGINT) AS mid, f[3] AS tag,
                    CAST(f[4] AS BIGINT) AS timestamp
             FROM loaded WHERE loaded.file = 'tags'),
all_tags AS (SELECT mid FROM tags UNION ALL
             SELECT mid FROM (SELECT * FROM new_tags EXCEPT SELECT uid, mid, tag, timestamp FROM tags)),
rated AS (SELECT mid, count(*) AS n, avg(score) AS mean FROM scores GROUP BY mid),
tagged AS (SELECT mid, count(*) AS n FROM all_tags GROUP BY mid)
SELECT m.mid, m.name, coalesce(r.n, 0) AS rating_count, coalesce(r.mean, 0.0) AS avg_score,
       coalesce(t.n, 0) AS tag_count
FROM names m LEFT JOIN rated r ON r.mid = m.mid LEFT JOIN tagged t ON t.mid = m.mid"""


def _pieces_sql(field: str) -> str:
    """Different non-empty pieces of a list text, in their order."""
    pieces = (f"list_filter(list_transform(string_split(coalesce({field}, ''), '|'), "
              "lambda x: trim(x, chr(32) || chr(9) || chr(10) || chr(13))), lambda x: x <> '')")
    return (f"list_filter({pieces}, lambda x, i: list_position(list_transform({pieces}, "
            "lambda y: lower(y)), lower(x)) = i)")


CATALOGUE_CLEANUP_SQL = f"""WITH {CATALOGUE_SQL},
clean AS (SELECT *, trim(issue, chr(32) || chr(9) || chr(10) || chr(13)) AS i,
                 trim(timelong, chr(32) || chr(9) || chr(10) || chr(13)) AS t,
                 trim(shoot, chr(32) || chr(9) || chr(10) || chr(13)) AS s FROM catalogue)
SELECT mid, trim(name, chr(32) || chr(9) || chr(10) || chr(13)) AS name,
       CASE WHEN regexp_full_match(i, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(i AS DATE)
            WHEN regexp_full_match(i, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
            THEN CAST(try_strptime(i, '%B %d, %Y') AS DATE) END AS released,
       CASE WHEN regexp_full_match(t, '[0-9]+ minutes') THEN TRY_CAST(string_split(t, ' ')[1] AS INTEGER) END AS minutes,
       CASE WHEN regexp_full_match(s, '[0-9]{{4}}') THEN CAST(s AS INTEGER) END AS year,
       {_pieces_sql("language")} AS languages, list_transform({_pieces_sql("genres")}, lambda g: lower(g)) AS genres,
       {_pieces_sql("actors")} AS actors, {_pieces_sql("directors")} AS directors
FROM clean"""
