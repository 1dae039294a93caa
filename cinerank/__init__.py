"""cinerank: a movie recommender's data work as Spark DataFrame jobs.

Catalogue, rating and tag tables go in; popularity statistics, ranked lists,
collaborative-filtering and content recommendations, text search results,
blended feeds and live per-user lists come out.  Every operator is
DataFrame-in, DataFrame-out, so Catalyst sees whole plans and can push
filters and prune columns down to the Parquet scans.

Layout:

* ``sources``   -- typed table scans and writes, raw text delivery parsing.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- the relational and model operators.
* ``plans``     -- end-to-end jobs of ``(spark, root)`` that read the tables.
* ``streaming`` -- log filter, event parsing and the live recommender.
"""

__version__ = "0.1.0"
