import json

import pytest

from tagweave.operators import responses as R
from tagweave.schemas import API_RESPONSES
from tagweave.sources import read_table
from tests.helpers import assert_same_rows, data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_response_queries_match_sql(spark, scale):
    folder = data_dir(scale)
    resp = read_table(spark, folder, "api_responses")
    usable = R.usable_responses(resp)
    assert_same_rows(usable, R.USABLE_RESPONSES_SQL, folder)
    assert_same_rows(R.response_errors(resp), R.RESPONSE_ERRORS_SQL, folder)
    assert_same_rows(R.validate_responses(resp), R.VALIDATE_RESPONSES_SQL, folder)
    profiles = R.parse_artist_info(usable)
    assert assert_same_rows(profiles, R.PARSE_ARTIST_INFO_SQL, folder) > 0
    assert_same_rows(R.name_corrections(profiles), R.NAME_CORRECTIONS_SQL, folder)
    assert assert_same_rows(R.seed_tags(usable), R.SEED_TAGS_SQL, folder) > 0
    assert assert_same_rows(R.seed_artists(usable), R.SEED_ARTISTS_SQL, folder) > 0
    assert assert_same_rows(R.tag_artist_edges(usable), R.TAG_ARTIST_EDGES_SQL, folder) > 0


def _resp(spark, rows):
    full = [(i, "run", m, k, 1, a, s, None, b) for i, (m, k, a, s, b) in enumerate(rows)]
    return spark.createDataFrame(full, API_RESPONSES)


def test_retry_rules(spark):
    ok = json.dumps({"artist": {"name": "A"}})
    df = _resp(spark, [
        ("artist.getInfo", "A", 1, 429, ""), ("artist.getInfo", "A", 2, 200, ok),
        ("artist.getInfo", "B", 1, 200, '{"error": 6, "message": "not found"}'),
        ("artist.getInfo", "C", 1, 500, "<html>"), ("artist.getInfo", "C", 2, 200, '{"trunc'),
        ("artist.getInfo", "C", 3, 503, ""), ("artist.getInfo", "C", 4, 429, ""),
    ])
    out = {r["request_key"]: r for r in R.usable_responses(df).collect()}
    assert out["A"]["usable"] and out["A"]["attempt"] == 2 and out["A"]["body"] == ok
    assert not out["B"]["usable"] and out["B"]["error_code"] == 6 and out["B"]["body"] is None
    assert out["C"]["attempt"] is None and not out["C"]["usable"]


def test_profile_normalisation(spark):
    # Made-up payload for the test: a bio with a trailing link, odd tag names.
    body = json.dumps({"artist": {"name": " Alpha ", "stats": {"listeners": ""},
                                  "tags": {"tag": [{"name": " Rock "}, {"name": ""}, {"name": " "},
                                                   {"x": 1}]},
                                  "bio": {"summary": " Text. <a href=\"x\">More</a>"}}})
    one = json.dumps({"artist": {"name": "B", "tags": {"tag": {"name": "solo"}},
                                 "stats": {"listeners": "12", "playcount": "x"}}})
    df = _resp(spark, [("artist.getInfo", "alpha", 1, 200, body), ("artist.getInfo", "b", 1, 200, one)])
    out = {r["requested_name"]: r for r in R.parse_artist_info(R.usable_responses(df)).collect()}
    a = out["alpha"]
    assert (a["artist_name"], a["listeners"], a["tags"], a["bio_summary"]) == ("Alpha", 0, ["rock", ""], "Text.")
    assert (out["b"]["tags"], out["b"]["listeners"], out["b"]["playcount"]) == ([], 12, 0)


def test_seed_artists_low_listener_entry_does_not_block(spark):
    page = json.dumps({"artists": {"artist": [
        {"name": "Zed", "listeners": "50"}, {"name": "zed", "listeners": "500"},
        {"name": "ZED", "listeners": "900"}, {"name": " ", "listeners": "900"}]}})
    df = _resp(spark, [("chart.getTopArtists", None, 1, 200, page)])
    out = R.seed_artists(R.usable_responses(df)).collect()
    assert [(r["artist_name"], r["position"]) for r in out] == [("zed", 1)]


def test_page_and_width_limits(spark):
    def tags_page(names):
        return json.dumps({"toptags": {"tag": [{"name": n} for n in names]}})

    df = spark.createDataFrame(
        [(0, "run", "tag.getTopTags", None, 1, 1, 200, None, tags_page([" Rock", "pop", "ROCK", ""])),
         (1, "run", "tag.getTopTags", None, 21, 1, 200, None, tags_page(["late"])),
         (2, "run", "tag.getTopTags", None, 2, 1, 200, None, tags_page(["jazz", "pop"])),
         (3, "run", "tag.getTopArtists", "rock", 1, 1, 200, None,
          json.dumps({"topartists": {"artist": [{"name": f" A{i} "} for i in range(105)]
                      + [{"name": " "}]}}))], API_RESPONSES)
    usable = R.usable_responses(df)
    assert [(r["tag"], r["position"]) for r in R.seed_tags(usable).orderBy("position").collect()] == \
        [("rock", 1), ("pop", 2), ("jazz", 3)]
    edges = R.tag_artist_edges(usable).collect()
    assert len(edges) == 100 and {r["rank"] for r in edges} == set(range(1, 101))
    assert all(r["artist_name"] == r["artist_name"].strip() != "" for r in edges)
