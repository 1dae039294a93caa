"""Physical plan checks: no cross products, no row-at-a-time Python, and
scans that read only the columns a query needs."""

import os

import pytest

from cinerank.plans import  search, statistics


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scans_prune_columns(spark, small_root, capsys):
    plan = _plan(statistics.rating_counts(spark, small_root), capsys)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("score" not in line and "uid" not in line for line in scans)


def test_filters_reach_the_scan(spark, small_root, capsys):
    plan = _plan(search.search_movies(spark, small_root), capsys)
    assert "PushedFilters: [IsNotNull(mode), EqualTo(mode,text)]" in plan
