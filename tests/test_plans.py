import datetime as dt

import pytest
from tagweave.plans import batch
from tagweave.session import TABLE_ROOT_CONF, table_root
from tagweave.sources import read_current
from tests.helpers import data_dir


def test_validation_writes_conformed_and_quarantine(spark, odd):
    result = batch.validate_snapshots_job(spark, odd)
    root = table_root(spark)
    conformed = read_current(spark, root, "artists_raw_conformed")
    quarantine = read_current(spark, root, "artists_raw_quarantine")
    valid = result.filter("valid").count()
    assert conformed.count() == valid == conformed.select("row_seq").distinct().count()
    assert quarantine.count() == result.filter("NOT valid").count() > 0
    assert quarantine.filter("reason IS NULL").count() == 0
    responses = batch.validate_responses_job(spark, odd)
    assert (read_current(spark, root, "api_responses_quarantine").count()
            == responses.filter("NOT valid").count())


def test_embedding_jobs_continue_from_the_published_table(spark, tmp_path):
    folder, root = data_dir("sf0.001"), spark.conf.get(TABLE_ROOT_CONF)
    spark.conf.set(TABLE_ROOT_CONF, str(tmp_path))
    try:
        assert batch.bootstrap_embeddings_job(spark, folder).count() > 0
        assert batch.bootstrap_embeddings_job(spark, folder).count() == 0
        merged = batch.sync_embeddings_job(spark, folder)
        assert merged.count() == batch.current_embeddings(spark, folder).count() == merged.select("artist_name").distinct().count()
        rebuilt = batch.backfill_embeddings_job(spark, folder).select("artist_name", "bio_hash")
        merged = batch.sync_embeddings_job(spark, folder).select("artist_name", "bio_hash")
        assert set(merged.collect()) >= set(rebuilt.join(merged, ["artist_name", "bio_hash"]).collect())
        assert merged.count() == rebuilt.count()
    finally:
        spark.conf.set(TABLE_ROOT_CONF, root)
