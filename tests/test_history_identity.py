"""Past versions, their metrics and merges, artist identities and tag suggestions, by hand-made rows and laws."""

import datetime as dt

from tagweave.operators import history, identity, responses
from tagweave.schemas import ARTISTS_RAW
from tests.helpers import canon

UTC = dt.timezone.utc


def _day(n):
    return dt.datetime(2026, 6, n, 2, tzinfo=UTC)  # 1 June 2026 is a Monday


def _log(spark, *rows):
    """Rows of (day, name, listeners, tags, bio); the log's other columns are alike."""
    return spark.createDataFrame(
        [(f"r{day}", None if day is None else _day(day), name, "", listeners, 0, tags, bio, "snowball", "x", i)
         for i, (day, name, listeners, tags, bio) in enumerate(rows)], ARTISTS_RAW)


def test_versions_end_with_the_next_run_of_the_artist(spark):
    log = _log(spark, (1, "Ann", 500, '["a"]', ""), (2, "ann", 500, "[]", ""), (4, "ANN", 900, '["b"]', ""),
               (4, "ANN", 900, '["b"]', ""), (None, "Ann", 900, '["c"]', ""), (3, "Ann", 5, '["d"]', ""))
    got = history.artist_versions(log).select("name_key", "artist_name", "valid_from", "valid_to", "tags")
    assert canon(got.collect()) == canon([("ANN", "Ann", _day(1), _day(2), ["a"]), ("ANN", "ANN", _day(4), None, ["b"])])


def test_weekly_merges_embed_changed_bios_only(spark):
    log = _log(spark, (1, "Ann", 500, '["a"]', "one"), (9, "Ann", 500, '["a"]', "one"), (16, "Ann", 500, '["a"]', "two"),
               (17, "Ann", 500, '["a"]', "three"), (2, "Bo", 500, '["a"]', " "), (3, "Cy", 500, '["a"]', "old"),
               (10, "CY", 500, '["a"]', ""))
    got = history.replay_embedding_merges(log)
    monday = lambda n: dt.datetime(2026, 6, n, tzinfo=UTC)
    assert canon(got.select("artist_name", "embedded_at", "source_run_id", "times_embedded").collect()) == canon(
        [("Ann", monday(22), "r17", 2), ("Cy", monday(8), "r3", 1)])
    assert {len(r[0]) for r in got.select("bio_embedding").collect()} == {768}


def test_spellings_chain_by_name_id_and_correction(spark):
    raw = spark.createDataFrame([("Strauß", "1"), (" STRAUSS", None), ("J. Strauss", "1"), ("Other", ""), ("Else", ""),
                                 (None, "1"), (" ", "1"), ("Else", "")], "artist_name string, mbid string")
    fixed = spark.createDataFrame([("Jon Straus", "J. Strauss"), ("Elsa", None)], "requested_name string, artist_name string")
    got = identity.resolve_artists(raw, fixed).collect()
    group = [" STRAUSS", "J. Strauss", "Jon Straus", "Strauß"]
    assert canon(got) == canon([(n, " STRAUSS", 4) for n in group] + [(n, n, 1) for n in ("Other", "Else", "Elsa")])


def test_neighbours_vote_once_for_each_tag(spark):
    table = spark.createDataFrame([("new", []), ("a", ["x", "x", "y", "", None]), ("b", ["x", "z"]), ("c", ["z", "y"])],
                                  "artist_name string, tags array<string>")
    near = spark.createDataFrame([("new", "a"), ("new", "b"), ("new", "gone"), ("a", "b"), ("a", "c")],
                                 "artist_name string, neighbor string")
    assert [tuple(r) for r in identity.suggest_tags(table, near).collect()] == [("new", "x", 2)]


def test_a_bad_entry_does_not_spoil_its_list(spark):
    bodies = {
        "artist.getInfo": '{"artist": {"name": "Ann", "tags": {"tag": [{"name": "A"}, 5, "b", null, {"name": "c"}]}}}',
        "tag.getTopTags": '{"toptags": {"tag": ["x", {"name": "rock"}, [1], {"name": "pop"}]}}',
        "chart.getTopArtists": '{"artists": {"artist": [7, {"name": "Ann", "listeners": "500"}]}}',
        "tag.getTopArtists": '{"topartists": {"artist": [{"name": "Ann"}, "x", {"name": "Bo"}]}}'}
    usable = spark.createDataFrame([("run", method, "k", 1, 1, True, None, body) for method, body in bodies.items()],
                                   "run_id string, method string, request_key string, page int, attempt int, "
                                   "usable boolean, error_code int, body string")
    assert responses.parse_artist_info(usable).first()["tags"] == ["a", "c"]
    assert canon(responses.seed_tags(usable).select("tag", "position").collect()) == [("pop", 2), ("rock", 1)]
    assert [r["artist_name"] for r in responses.seed_artists(usable).collect()] == ["Ann"]
    assert canon(responses.tag_artist_edges(usable).select("rank", "artist_name").collect()) == [(1, "Ann"), (3, "Bo")]
