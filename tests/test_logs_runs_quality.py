import datetime as dt

import pytest

from tagweave.operators import catalog, clean
from tagweave.sources import read_table
from tests.helpers import assert_same_rows, data_dir

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
SCALES = ["sf0.01", "odd"]


def tables(spark, folder):
    return {n: read_table(spark, folder, n) for n in
            ["artists_raw", "pipeline_runs", "api_responses", "artist_embeddings", "metric_results"]}


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_queries_match_sql(spark, scale):
    folder = data_dir(scale)
    raw = read_table(spark, folder, "artists_raw")
    c = clean.clean_artists(raw)
    assert_same_rows(catalog.tier_distribution(c), catalog.TIER_DISTRIBUTION_SQL, folder)
    assert_same_rows(catalog.name_variants(raw), catalog.NAME_VARIANTS_SQL, folder)
    assert_same_rows(catalog.discovery_tag_yield(c), catalog.DISCOVERY_TAG_YIELD_SQL, folder)
    assert_same_rows(catalog.listener_growth(raw), catalog.LISTENER_GROWTH_SQL, folder)
    assert assert_same_rows(catalog.history_changes(raw), catalog.HISTORY_CHANGES_SQL, folder) > 0
    assert assert_same_rows(catalog.tag_trends(raw), catalog.TAG_TRENDS_SQL, folder) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_history_with_small_buckets_matches_sql(spark, scale):
    folder = data_dir(scale)
    raw = read_table(spark, folder, "artists_raw")
    assert assert_same_rows(catalog.history_changes(raw, seq_block=3),
                            catalog.HISTORY_CHANGES_SQL, folder) > 0


def test_history_stitches_days(spark):
    from tagweave.schemas import ARTISTS_RAW
    d1, d2 = dt.datetime(2025, 1, 1, 2), dt.datetime(2025, 1, 5, 2)
    rows = [("r1", d1, "A", "", 100, 0, '["x"]', "", "snowball", "t", 1),
            ("r1", d1, "a", "", 120, 0, '["x"]', "", "refresh", "", 2),
            ("r2", d2, "A", "", 121, 0, '["y"]', "", "snowball", "t", 3),
            ("r2", d2, "A", "", 121, 0, '["y"]', "", "snowball", "t", 3)]
    out = catalog.history_changes(spark.createDataFrame(rows, ARTISTS_RAW)).collect()
    got = sorted((r["row_seq"], r["prev_row_seq"], r["drifted"], r["tags_changed"]) for r in out)
    assert got == [(2, 1, True, False), (3, 2, False, True)]
