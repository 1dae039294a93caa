import numpy as np
import pytest
from cinerank.plans import recommend as rc
from conftest import assert_same

CASES = [
    (rc.predict_ratings, rc.PREDICT_RATINGS_SQL),
    (rc.user_recs_from_factors, rc.USER_RECS_FROM_FACTORS_SQL),
    (rc.user_recs_unseen_from_factors, rc.USER_RECS_UNSEEN_FROM_FACTORS_SQL),
    (rc.item_similarity_from_factors, rc.ITEM_SIMILARITY_FROM_FACTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _brute_force_similar(vectors, k, threshold):
    out = {}
    for a, va in vectors.items():
        na = np.linalg.norm(va)
        if na == 0:
            continue
        cands = []
        for b, vb in vectors.items():
            nb = np.linalg.norm(vb)
            if a == b or nb == 0:
                continue
            s = round(float(np.dot(va, vb) / (na * nb)), 6)
            if s > threshold:
                cands.append((-s, b))
        out[a] = [b for _, b in sorted(cands)[:k]]
    return out


def test_lsh_returns_only_true_pairs_with_high_recall(spark, root):
    exact = {(r.src_mid, r.mid) for r in rc.item_similarity_from_factors(spark, root).collect()}
    approx = rc.lsh_item_similarity(spark, root).collect()
    got = {(r.src_mid, r.mid) for r in approx}
    assert all(r.score > 0.8 for r in approx)
    assert len(got & exact) >= 0.9 * len(exact)
