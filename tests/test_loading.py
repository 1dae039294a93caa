import pytest
from pyspark.sql import functions as F

from cinerank.operators import catalogue as cat
from cinerank.plans import loading as ld
from conftest import assert_same

CASES = [
    (ld.load_base_tables, ld.LOAD_BASE_TABLES_SQL),
    (ld.landing_rejects, ld.LANDING_REJECTS_SQL),
    (ld.delivery_merge_job, ld.DELIVERY_MERGE_SQL),
    (ld.catalogue_cleanup_job, ld.CATALOGUE_CLEANUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_text_files_load_or_fail(spark, tmp_path):
    from cinerank.sources import text
    # made-up files for the test; the second holds a header line on purpose
    good = tmp_path / "ratings_ok"
    good.mkdir()
    (good / "part.csv").write_text("1,7,4.5,1260759144\n2,7,3,1260759145\n")
    df = text.load_ratings(spark, str(good))
    assert sorted((r.uid, r.score) for r in df.collect()) == [(1, 4.5), (2, 3.0)]
    bad = tmp_path / "ratings_bad"
    bad.mkdir()
    (bad / "part.csv").write_text("1,7,4.5,1260759144\nuid,mid,score,timestamp\n")
    with pytest.raises(ValueError):
        text.load_ratings(spark, str(bad))
    typed, rejects = text.load_ratings(spark, str(bad), on_error="quarantine")
    assert typed.count() == 1 and [r.line for r in rejects.collect()] == [
        "uid,mid,score,timestamp"]
    movies = tmp_path / "movies"
    movies.mkdir()
    (movies / "m.txt").write_text(
        "7^ Harbour Lights ^A pilot.^98 minutes^March 3, 2004^2003^English^Drama^A^B\n")
    assert text.load_movies(spark, str(movies)).first().name == "Harbour Lights"
    tags = tmp_path / "tags"
    tags.mkdir()
    (tags / "t.csv").write_text("1,7, slow burn ,1260759200\n")
    assert text.load_tags(spark, str(tags)).first().tag == "slow burn"


def test_merging_a_delivery_again_changes_nothing(spark, root, tmp_path):
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    once = ld.delivery_merge_job(spark, root, first)
    spark.read.parquet(f"{root}/landing_lines.parquet").write.parquet(f"{first}/landing_lines.parquet")
    twice = ld.delivery_merge_job(spark, first, again)
    assert once.count() and once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    for table in ("movies", "ratings", "tags"):
        a, b = (spark.read.parquet(f"{out}/{table}.parquet") for out in (first, again))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, table


def test_typed_catalogue_fields(spark):
    # made-up catalogue texts, most of them deliberately odd
    issues = {" march 03, 2004\n": "2004-03-03", "2004-03-03": "2004-03-03", "February 30, 2004": None, "Mar 3, 2004": None,
              "2004-3-3": None, "": None, None: None, "Unknown": None, "MAY 1, 1999": "1999-05-01", "2004-13-01": None}
    rows = [(k, "A\t", issue, "98 minutes" if k else "98 min", "2003" if k else "203", "Drama|drama | |War", None)
            for k, issue in enumerate(issues)]
    table = spark.createDataFrame(rows, "mid long, name string, issue string, timelong string, shoot string, genres string, actors string")
    for name in ("language", "directors"):
        table = table.withColumn(name, F.lit(" One | Two|one"))
    got = {r.mid: r for r in cat.typed_catalogue(table).collect()}
    assert [str(got[k].released) for k in range(len(issues))] == [str(v) for v in issues.values()]
    assert (got[0].minutes, got[0].year, got[0].unread) == (None, None, ["timelong", "shoot"])
    assert (got[1].name, got[1].minutes, got[1].year, got[1].genres, got[1].actors, got[1].languages) == (
        "A", 98, 2003, ["drama", "war"], [], ["One", "Two"])
    assert [k for k in got if "issue" in got[k].unread] == [2, 3, 4, 7, 9]
