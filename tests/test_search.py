import random

import pytest
from pyspark.sql import Row

from cinerank.operators import search
from cinerank.plans import search as sr
from conftest import assert_same

CASES = [
    (sr.search_index_job, sr.SEARCH_INDEX_SQL),
    (sr.term_document_frequency, sr.TERM_DOCUMENT_FREQUENCY_SQL),
    (sr.search_movies, sr.SEARCH_MOVIES_SQL),
    (sr.fuzzy_genre_search, sr.FUZZY_GENRE_SEARCH_SQL),
    (sr.more_like_this, sr.MORE_LIKE_THIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_index_laws(spark, root):
    idx = sr.search_index_job(spark, root)
    bad = idx.groupBy("mid", "field", "field_len").sum("tf") \
        .where("`sum(tf)` != field_len").count()
    assert bad == 0
    assert idx.where("term != lower(term)").count() == 0


def test_fuzzy_edit_budget(spark):
    corpus = spark.createDataFrame(
        [Row(mid=1, genres="Family|Drama"), Row(mid=2, genres="War"), Row(mid=3, genres="Crime")])
    postings = search.scored_postings(search.term_index(corpus, ["genres"]),
                                      search.term_statistics(search.term_index(corpus, ["genres"])))
    queries = spark.createDataFrame(
        [Row(query_id=1, text="famliy"), Row(query_id=2, text="wa"),
         Row(query_id=3, text="Crmie"), Row(query_id=4, text="drma")])
    got = {(r.query_id, r.mid) for r in search.fuzzy_search(postings, queries).collect()}
    # 'famliy' is a swap (two edits, allowed for 6 letters); 'wa' needs an
    # exact match; 'crmie' is a swap in a 5-letter word (two edits > one).
    assert got == {(1, 1), (4, 1)}


def test_near_terms_match_a_plain_comparison(spark):
    """Made-up words of 1 to 12 letters over a small alphabet, so that many are near."""
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abc", k=draw.randint(1, 5))) + draw.choice(["", "xyzuvw"]) + draw.choice("ab")
                    for _ in range(250)})

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = {(a, b) for a in words for b in words if edits(a, b) <= (0 if len(a) <= 2 else 1 if len(a) <= 5 else 2)}
    table = spark.createDataFrame([(w,) for w in words], "q string")
    got = search.near_terms(table, table.withColumnRenamed("q", "term")).collect()
    assert len(got) == len(want) and {(r.q, r.term) for r in got} == want
    assert all(abs(r.closeness - (1 - edits(r.q, r.term) / max(len(r.q), len(r.term)))) < 1e-12 for r in got)


def test_blank_and_punctuation_queries_give_nothing(spark):
    corpus = spark.createDataFrame([Row(mid=1, name="Harbour Lights", descri="A pilot")])
    postings = search.scored_postings(search.term_index(corpus, ["name", "descri"]),
                                      search.term_statistics(
                                          search.term_index(corpus, ["name", "descri"])))
    queries = spark.createDataFrame([Row(query_id=1, text="   "), Row(query_id=2, text="?!"),
                                     Row(query_id=3, text="HARBOUR!")])
    got = [(r.query_id, r.mid) for r in search.text_search(postings, queries).collect()]
    assert got == [(3, 1)]


def test_search_page_matches_result_sql(spark, root, duck):
    assert_same(sr.search_page(spark, root), duck, sr.SEARCH_PAGE_SQL)
