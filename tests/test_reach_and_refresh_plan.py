import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagweave.operators import reach
from tagweave.schemas import ARTISTS_RAW
from tests.helpers import canon

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
RNG = random.Random(21)


def log_rows(spark, rows):
    """Log rows from (run, time, artist, tags)."""
    return spark.createDataFrame([(run, at, name, "", 5, 5, tags, "", "refresh", "", i) for i, (run, at, name, tags) in enumerate(rows)],
                                 ARTISTS_RAW)


def test_reach_of_tags_is_close_to_exact_counts(spark):
    rows, seen = [], defaultdict(set)
    for i in range(30_000):
        year, tags = RNG.choice([2025, 2026]), RNG.sample(["rock", "pop", "jazz", ""], RNG.randrange(1, 4))
        rows.append((f"r{year}{i % 3}", dt.datetime(year, 5, 1 + i % 3), f"Artist {RNG.randrange(25_000)}", str(tags).replace("'", '"')))
        for tag in tags:
            seen[tag, year].add(rows[-1][2])
    rows += rows[:100] + [("x", None, "nobody", '["rock"]'), ("r", dt.datetime(2025, 1, 1), "  ", '["rock"]'), ("r", dt.datetime(2025, 1, 1), "a", "no")]
    pairs = spark.createDataFrame([("pop", "rock"), ("", "jazz"), ("jazz", "never")], "tag_a string, tag_b string")
    found = reach.tag_set_reach(reach.tag_summaries(log_rows(spark, rows)), pairs).collect()
    assert {(r.tag_a, r.tag_b, r.year) for r in found} == {(a, b, y) for a, b in (("pop", "rock"), ("", "jazz")) for y in (2025, 2026)}
    for r in found:
        a, b = seen[r.tag_a, r.year], seen[r.tag_b, r.year]
        assert r.either_estimate == pytest.approx(len(a | b), rel=0.05)
        assert abs(r.both_estimate - len(a & b)) <= 0.05 * len(a | b) and 0 <= r.both_estimate <= r.either_estimate


def test_sketches_are_copied_for_blocks_of_tags_not_for_pairs(spark):
    tags = [f"t{i}" for i in range(24)]
    rows = [("r", dt.datetime(2025, 1, 1), f"artist {i}", str(RNG.sample(tags, 12)).replace("'", '"')) for i in range(200)]
    summaries = reach.tag_summaries(log_rows(spark, rows)).cache()
    pairs = spark.createDataFrame([(a, b) for a in tags for b in tags if a < b], "tag_a string, tag_b string")
    answers = reach.tag_set_reach(summaries, pairs, block_tags=8)
    assert canon(answers.collect()) == canon(reach.tag_set_reach(summaries, pairs, block_tags=100).collect())
    assert answers.count() == pairs.count()
    held = reach.blocks_of_sketches(summaries, reach.pairs_in_blocks(pairs, 3))
    assert held.agg(F.sum(F.size("sketches"))).first()[0] <= 24 * 5
