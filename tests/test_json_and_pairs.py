"""Strict JSON text, long tag lists and the evaluation time, by hand-made rows."""

import datetime as dt
import time

from pyspark.sql import functions as F

from tagweave.functions import parse_json_array
from tagweave.operators import graph, responses
from tagweave.session import NOW_CONF, resolve_now

ARRAYS = [('["a", "b"]', ["a", "b"]), ('["a"]\n', ["a"]), (" [1, null] ", ["1", None]), ("[]", []),
          ('["a"] ["b"]', None), ('["a"] x', None), ("['a']", None), ('["a"', None), ('{"a": 1}', None),
          ("not json", None), ("", None), (None, None), ('["a"],["b"]', None), ('["x"],2] junk', None), ('["x"],1]', None)]


def test_arrays_are_whole_strict_json(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(ARRAYS)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(parse_json_array("t")).collect()]
    assert got == [expected for _, expected in ARRAYS]


def test_bodies_that_are_not_json_objects_decide_nothing(spark):
    bodies = ['{"a": 1} junk', "{'a': 1}", "[1]", '{"a":1},2] junk', '{"a": 1}\n']
    rows = spark.createDataFrame(
        [(i, "run", "artist.getInfo", "x", 1, i + 1, 200, body) for i, body in enumerate(bodies)],
        "response_id bigint, run_id string, method string, request_key string, page int, attempt int, "
        "http_status int, body string")
    assert [r["attempt"] for r in responses.request_outcomes(rows, max_attempts=5).select("attempt").collect()] == [5]


def test_pairs_of_a_long_tag_list(spark):
    tags = [f"t{i:04d}" for i in range(2000)] + ["t0000", "t0000", None]
    rows = spark.createDataFrame([(5, tags), (1, ["b", "a", "b"]), (1, []), (1, None)], "listeners bigint, tags array<string>")
    start = time.monotonic()
    got = graph.tag_pairs(rows, "listeners").groupBy("listeners").agg(F.count("*"), F.sum("w")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (5, 1999000, 1999000 + 2 * 1999)]
    assert time.monotonic() - start < 60


def test_the_evaluation_time_is_now_unless_stated(spark, monkeypatch):
    stated = spark.conf.get(NOW_CONF)
    monkeypatch.delenv("TAGWEAVE_NOW", raising=False)
    spark.conf.unset(NOW_CONF)
    try:
        assert abs(resolve_now(spark) - dt.datetime.now(dt.timezone.utc)) < dt.timedelta(minutes=1)
    finally:
        spark.conf.set(NOW_CONF, stated)
    assert resolve_now(spark) == dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
