import tempfile

from tagweave.operators import clean, graph
from tagweave.sources import  read_table


def test_pair_policy_as_sql_function(spark, sf001):
    pairs = graph.tag_co_occurrence(clean.clean_artists(read_table(spark, sf001, "artists_raw")))
    pairs.createOrReplaceTempView("pairs_for_policy")
    fn = graph.register_pair_policy(spark)
    public = spark.sql(f"SELECT * FROM pairs_for_policy WHERE {fn}('PUBLIC', artist_count)")
    admin = spark.sql(f"SELECT * FROM pairs_for_policy WHERE {fn}('ACCOUNTADMIN', artist_count)")
    assert public.count() == graph.visible_pairs(pairs, "PUBLIC").count()
    assert admin.count() == pairs.count()
