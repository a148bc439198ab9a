import datetime as dt
import json
import os
import tempfile
from collections import Counter

from tagweave.operators import communities, cover
from tagweave.operators import responses as R
from tagweave.schemas import API_RESPONSES
from tagweave.sources import stored
from tagweave.streaming import profiles
from tests.helpers import canon


def test_links_are_not_broadcast_at_each_step(spark):
    links = stored(spark.range(2000).selectExpr("concat('t', id % 40) AS node", "concat('t', id % 37) AS other", "id AS weight"))
    nodes = stored(spark.range(40).selectExpr("concat('t', id) AS node", "id AS degree", "concat('t', id % 5) AS community"))
    plan = communities._best_moves(links, nodes, 100)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and plan.count("BroadcastHashJoin") <= 2


def test_cover_reaches_every_tagged_artist_within_the_margin(spark):
    sets = [["rock", "indie"]] * 5 + [["rock", "pop"]] * 4 + [["indie", "pop"]] * 4 + [["jazz", None, ""]] * 3
    sets += [["folk", "jazz", "jazz"], ["solo"], [], None, [None, ""]]
    clean = spark.createDataFrame([(f"A{i}", s) for i, s in enumerate(sets)], "artist_name string, tags array<string>")
    rows = cover.seed_tag_cover(clean).orderBy("position").collect()
    left = [s for s in ({t for t in s or [] if t} for s in sets) if s]
    tagged, covered = len(left), 0
    for place, row in enumerate(rows, 1):
        adds = Counter(t for s in left for t in s)
        covered += adds[row["tag"]]
        assert (row["position"], row["new_artists"], row["covered"]) == (place, adds[row["tag"]], covered)
        assert 100 * adds[row["tag"]] >= 90 * max(adds.values())
        left = [s for s in left if row["tag"] not in s]
    assert not left and covered == tagged
    assert cover.seed_tag_cover(clean.where("tags IS NULL")).count() == 0


def modularity(pairs, group):
    weight = sum(w for _, _, w in pairs)
    inside, degree = Counter(), Counter()
    for a, b, w in pairs:
        degree[group[a]] += w
        degree[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[c] / weight - (degree[c] / (2 * weight)) ** 2 for c in degree)


def test_no_single_step_improves_the_communities(spark):
    # Two dense groups with a weak pair between them, and a pair apart.
    pairs = [("a", "b", 9), ("a", "c", 8), ("b", "c", 9), ("c", "d", 3), ("d", "e", 7), ("d", "f", 9), ("e", "f", 8),
             ("y", "z", 4)]
    rows = communities.genre_communities(
        spark.createDataFrame(pairs, "tag_a string, tag_b string, artist_count bigint")).collect()
    group = {r["tag"]: r["community"] for r in rows}
    assert group == dict(zip("abcdefyz", "aaadddyy"))
    assert {r["tag"]: r["community_size"] for r in rows} == dict(zip("abcdefyz", [3] * 6 + [2] * 2))
    best = modularity(pairs, group)
    assert all(abs(r["modularity"] - best) < 1e-12 for r in rows)
    for target in ["a", "d", "y", "new"]:
        assert all(modularity(pairs, {**group, tag: target}) <= best + 1e-6 for tag in group)
        assert all(modularity(pairs, {t: target if c == old else c for t, c in group.items()}) <= best + 1e-6
                   for old in "ady")


def landed():
    # Made-up API answers: retries, an error answer that arrives late, copies, a NULL key and broken text.
    def body(name, listeners):
        return json.dumps({"artist": {"name": name, "stats": {"listeners": str(listeners)},
                                      "tags": {"tag": [{"name": " Rock "}]}}})
    t = dt.datetime(2026, 1, 1)
    rows = [("r1", "A", 2, 200, body("A", 10)), ("r1", "A", 1, 500, None), ("r2", "A", 1, 200, body("A!", 20)),
            ("r2", "B", 3, 200, body("B", 5)), ("r2", "B", 1, 200, '{"error": 6}'), ("r1", "C", 2, 200, body("late", 1)),
            ("r1", "C", 1, 200, body("first", 2)), ("r1", None, 1, 200, body("N", 2)), ("r1", "D", 1, 200, "[1"),
            ("r1", "E", 5, 200, body("E", 2)), ("r3", "A", 1, 200, '{"error": 6}'), ("r1", "a", 1, 200, body("a", 3))]
    made = [(i, run, R.ARTIST_INFO, key, 1, attempt, status, t + dt.timedelta(seconds=i), text)
            for i, (run, key, attempt, status, text) in enumerate(rows)]
    return made + [made[2], made[5]]


def test_streamed_profiles_do_not_depend_on_order_and_survive_a_stop(spark):
    data = spark.createDataFrame(landed(), API_RESPONSES)
    wanted = R.parse_artist_info(R.usable_responses(data.where("request_key IS NOT NULL")))
    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        source, root, progress = (os.path.join(scratch, x) for x in ("in", "state", "progress"))
        for part in order:  # the stream stops after every file and goes on
            data.where(f"response_id % 3 = {part}").coalesce(1).write.mode("append").parquet(source)
            profiles.maintain_profiles(spark, source, root, progress, buckets=4)
        results.append(canon(profiles.published_profiles(spark, root).collect()))
    assert results[0] == results[1]
    rows = {r["requested_name"]: r for r in profiles.published_profiles(spark, root).collect()}
    assert {n: (r["artist_name"], r["listeners"], r["run_id"], r["runs"]) for n, r in rows.items()} == {
        "A": ("A!", 20, "r2", 2), "C": ("first", 2, "r1", 1), "a": ("a", 3, "r1", 1)}
    assert rows.keys() == {r["requested_name"] for r in wanted.collect()}
    profiles.process_batch(data.where("response_id % 3 = 1"), 2, root, 4)  # the last batch once more
    assert canon(profiles.published_profiles(spark, root).collect()) == results[1]
