import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagweave.operators import clean, graph
from tagweave.schemas import ARTISTS_RAW
from tagweave.sources import read_table
from tests.helpers import assert_same_rows

T1 = dt.datetime(2025, 1, 1, 2, 0)
T2 = dt.datetime(2025, 1, 2, 2, 0)


def raw_rows(spark, rows):
    full = [(f"r{run}", T1 if run == 1 else T2, name, "", listeners, 0, tags, "", source,
             "x" if source == "snowball" else ("chart_seed" if source == "chart_seed" else ""),
             seq) for seq, run, name, listeners, tags, source in rows]
    return spark.createDataFrame(full, ARTISTS_RAW)


HAND_MADE = [
    (1, 1, "Alpha", 900, '["rock"]', "snowball"),
    (2, 2, "ALPHA", 1000000, '["rock","indie"]', "refresh"),
    (3, 1, "Beta", 100000, '["rock","indie","rock"]', "snowball"),
    (4, 2, "Beta", 99, '["pop"]', "refresh"),
    (5, 1, "Gamma", 10000, "[]", "chart_seed"),
    (6, 1, "Gamma", 10000, '["indie","rock","pop"]', "snowball"),
    (7, 1, "Delta", 5000, '["rock","indie"]', "snowball"),
    (8, 2, "Delta", 5000, "[]", "snowball"),
    (9, 1, "Echo", 100, "not json", "chart_seed"),
    (10, 1, "Foxtrot", 9999, '{"a":"b"}', "snowball"),
    (11, 1, "  ", 500, '["rock"]', "snowball"),
    (12, 1, None, 500, '["rock"]', "snowball"),
    (13, 1, " Alpha", 200, '["jazz"]', "snowball"),
]


def test_clean_hand_made(spark):
    out = {r["artist_name"]: r for r in clean.clean_artists(raw_rows(spark, HAND_MADE)).collect()}
    assert set(out) == {"ALPHA", "Beta", "Gamma", "Echo", " Alpha"}
    assert out["ALPHA"]["popularity_tier"] == "mega"
    assert out["Beta"]["tag_count"] == 3 and out["Beta"]["popularity_tier"] == "major"
    assert out["Gamma"]["source"] == "snowball" and out["Gamma"]["popularity_tier"] == "mid"
    assert out["Echo"]["tags"] is None and out["Echo"]["tag_count"] is None
    assert out[" Alpha"]["popularity_tier"] == "niche"


def test_pairs_hand_made(spark):
    pairs = graph.tag_co_occurrence(clean.clean_artists(raw_rows(spark, HAND_MADE))).collect()
    assert [tuple(r) for r in pairs] == [("indie", "rock", 3, 1210000, 302500.0)]


def test_sharp_s_folds_to_double_s(spark):
    rows = [(1, 1, "Straße", 500, '["a"]', "snowball"), (2, 2, "STRASSE", 600, '["b"]', "snowball")]
    out = clean.clean_artists(raw_rows(spark, rows)).collect()
    assert [r["artist_name"] for r in out] == ["STRASSE"]


def test_null_and_numeric_tag_elements(spark):
    rows = [(1, 1, "A", 500, '["x", null, 5]', "snowball"), (2, 1, "B", 500, '["x"] junk', "snowball")]
    out = {r["artist_name"]: r for r in clean.clean_artists(raw_rows(spark, rows)).collect()}
    assert out["A"]["tags"] == ["x", None, "5"] and out["A"]["tag_count"] == 3
    assert "B" not in out


def test_pair_plan_has_no_join(spark, sf001):
    pairs = graph.tag_co_occurrence(clean.clean_artists(read_table(spark, sf001, "artists_raw")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_matches_sql(spark, scale):
    from tests.helpers import data_dir
    folder = data_dir(scale)
    df = clean.clean_artists(read_table(spark, folder, "artists_raw"))
    assert assert_same_rows(df, clean.CLEAN_ARTISTS_SQL, folder) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pairs_match_sql(spark, scale):
    from tests.helpers import data_dir
    folder = data_dir(scale)
    c = clean.clean_artists(read_table(spark, folder, "artists_raw"))
    assert assert_same_rows(graph.tag_co_occurrence(c), graph.TAG_CO_OCCURRENCE_SQL, folder) > 0
    assert_same_rows(graph.top_pairs_per_tag(graph.tag_co_occurrence(c)),
                     graph.TOP_PAIRS_PER_TAG_SQL, folder)
    assert_same_rows(graph.tag_artist_counts(c), graph.TAG_ARTIST_COUNTS_SQL, folder)
    assert_same_rows(graph.visible_pairs(graph.tag_co_occurrence(c), "PUBLIC"),
                     graph.VISIBLE_PAIRS_SQL, folder)


def test_visible_pairs_privileged(spark, sf001):
    c = clean.clean_artists(read_table(spark, sf001, "artists_raw"))
    pairs = graph.tag_co_occurrence(c)
    assert graph.visible_pairs(pairs, "ACCOUNTADMIN").count() == pairs.count()
    assert graph.visible_pairs(pairs, "accountadmin").filter(F.col("artist_count") < 10).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_and_clusters_match_sql(spark, scale):
    from tests.helpers import data_dir
    folder = data_dir(scale)
    c = clean.clean_artists(read_table(spark, folder, "artists_raw"))
    comps = graph.tag_components(graph.tag_co_occurrence(c))
    assert assert_same_rows(comps, graph.TAG_COMPONENTS_SQL, folder) > 0
    clusters = graph.genre_clusters(comps, graph.tag_artist_counts(c))
    assert assert_same_rows(clusters, graph.GENRE_CLUSTERS_SQL, folder) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_similarity_and_growth_match_sql(spark, scale):
    from tagweave.operators import catalog
    from tests.helpers import data_dir
    folder = data_dir(scale)
    raw = read_table(spark, folder, "artists_raw")
    c = clean.clean_artists(raw)
    sim = graph.tag_similarity(graph.tag_co_occurrence(c), graph.tag_artist_counts(c))
    assert assert_same_rows(sim, graph.TAG_SIMILARITY_SQL, folder) > 0
    assert sim.filter("jaccard <= 0 OR jaccard > 1").count() == 0
    growth = catalog.catalogue_growth(raw)
    assert assert_same_rows(growth, catalog.CATALOGUE_GROWTH_SQL, folder) > 0
