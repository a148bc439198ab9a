import datetime as dt
import os
import tempfile

from tagweave.operators import clean, graph
from tagweave.schemas import ARTISTS_RAW
from tagweave.streaming import maintain
from tests.helpers import canon

T = [dt.datetime(2025, 1, d, 2) for d in range(1, 6)]


def rows():
    # Made-up snapshot rows: an artist removed by a newer untagged row, a seed
    # that hides older tags, a late row, a repeated row, blank and NULL names.
    r = []
    seq = 0

    def add(run, name, listeners, tags, source):
        nonlocal seq
        r.append((f"r{run}", T[run], name, "", listeners, 0, tags, "", source,
                  "x" if source == "snowball" else "", seq))
        seq += 1
    for i in range(6):
        add(0, f"A{i}", 1000 * (i + 1), '["rock","indie","pop"]', "snowball")
    add(1, "A0", 5000, "[]", "snowball")
    add(2, "a1", 200, '["jazz","rock","indie"]', "refresh")
    add(3, "A2", 300, "[]", "chart_seed")
    add(0, "A3", 999, '["rock","indie"]', "snowball")
    add(4, "  ", 500, '["rock"]', "snowball")
    add(4, None, 500, '["rock"]', "snowball")
    r.append(r[1])
    return r


def write_files(spark, folder, data, parts):
    df = spark.createDataFrame(data, ARTISTS_RAW)
    for p in parts:
        df.filter(df.row_seq % 4 == p).coalesce(1).write.mode("append").parquet(folder)


def test_replayed_batch_overwrites(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(scratch, "state")
    df = spark.createDataFrame(rows(), ARTISTS_RAW)
    maintain.process_batch(df.filter("row_seq < 6"), 0, root)
    maintain.process_batch(df.filter("row_seq >= 6"), 1, root)
    maintain.process_batch(df.filter("row_seq >= 6"), 1, root)
    assert (canon(maintain.current_pairs(spark, root).collect())
            == canon(graph.tag_co_occurrence(clean.clean_artists(df)).collect()))
