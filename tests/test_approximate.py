import pytest

from tagweave.operators import catalog, clean, graph
from tagweave.sources import read_table
from tests.helpers import data_dir, duck_rows


@pytest.mark.parametrize("scale,limit", [("sf0.1", catalog.REACH_EXACT_LIMIT), ("sf0.1", 150),
                                         ("odd", catalog.REACH_EXACT_LIMIT)])
def test_tag_reach_within_tolerance(spark, scale, limit):
    folder = data_dir(scale)
    raw = read_table(spark, folder, "artists_raw")
    est = {r["tag"]: r["artists_estimate"] for r in catalog.approx_tag_reach(raw, exact_limit=limit).collect()}
    _, rows = duck_rows(catalog.APPROX_TAG_REACH_SQL, folder)
    exact = dict(rows)
    assert set(est) == set(exact)
    for tag, n in exact.items():
        if n <= 100 and limit >= 100:
            assert est[tag] == n
        else:
            assert abs(est[tag] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approx_pairs_within_tolerance(spark, scale):
    c = clean.clean_artists(read_table(spark, data_dir(scale), "artists_raw")).cache()
    exact = {(r[0], r[1]): r[2] for r in graph.tag_co_occurrence(c, 1).collect()}
    approx = {(r[0], r[1]): r[2] for r in graph.approx_tag_co_occurrence(c).collect()}
    for pair, n in exact.items():
        if n >= 4:
            assert pair in approx
        if n <= 1:
            assert pair not in approx
    for pair, est in approx.items():
        n = exact[pair]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)
    assert not set(approx) - set(exact)


def test_approx_pairs_plan_prunes_before_pairing(spark):
    c = clean.clean_artists(read_table(spark, data_dir("sf0.01"), "artists_raw"))
    plan = graph.approx_tag_co_occurrence(c)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEval" not in plan
