"""Batch jobs over the stored tables, one per question the catalogue answers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators import (catalog, clean, communities, cover, embeddings, graph, history, identity,
                                quality, reach, refresh, runs)
from tagweave.operators import responses as resp
from tagweave.schemas import ARTIST_EMBEDDINGS, CLEAN_ARTISTS, TAG_CO_OCCURRENCE, TAG_SUMMARIES
from tagweave.session import checkpoint_dir, resolve_now, table_root
from tagweave.sources import (append_rows, publish_version, read_appended, read_current, read_table, stored,
                              table_path)
from tagweave.sources.catalog import register_derived

CLEAN_TABLE = "artists_clean"
PAIR_TABLE = "tag_co_occurrence"
EMBEDDING_TABLE = "artist_embeddings"
METRIC_TABLE = "metric_results"


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "artists_raw")


def _clean(spark, data_dir, min_listeners=clean.MIN_LISTENERS):
    return clean.clean_artists(_raw(spark, data_dir), min_listeners)


def _pairs(spark, data_dir, min_artists=graph.MIN_ARTISTS):
    return graph.tag_co_occurrence(_clean(spark, data_dir), min_artists)


def _usable(spark, data_dir):
    return resp.usable_responses(read_table(spark, data_dir, "api_responses"))


def _profiles(spark, data_dir):
    return resp.parse_artist_info(_usable(spark, data_dir))


# -- clean table and tag graph ------------------------------------------------

def write_clean_table(spark: SparkSession, clean_df: DataFrame) -> DataFrame:
    """Publish a new version of the clean table and read it back."""
    path = publish_version(clean_df, table_root(spark), CLEAN_TABLE)
    register_derived(spark, {CLEAN_TABLE: path})
    return spark.read.schema(CLEAN_ARTISTS).parquet(path)


def write_pair_table(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    path = publish_version(pairs, table_root(spark), PAIR_TABLE)
    register_derived(spark, {PAIR_TABLE: path})
    return spark.read.schema(TAG_CO_OCCURRENCE).parquet(path)


def clean_artists_job(spark: SparkSession, data_dir: str,
                      min_listeners: int = clean.MIN_LISTENERS) -> DataFrame:
    """Rebuild the clean artist table, replacing the previous version."""
    return write_clean_table(spark, _clean(spark, data_dir, min_listeners))


def tag_co_occurrence_job(spark: SparkSession, data_dir: str,
                          min_artists: int = graph.MIN_ARTISTS) -> DataFrame:
    """Rebuild the tag pair table, replacing the previous version."""
    return write_pair_table(spark, _pairs(spark, data_dir, min_artists))


def visible_pairs_job(spark: SparkSession, data_dir: str,
                      role: str = graph.DEFAULT_ROLE) -> DataFrame:
    """Pair rows that ``role`` may see under the visibility policy (public threshold 10)."""
    return graph.visible_pairs(_pairs(spark, data_dir), role)


def top_pairs_per_tag_job(spark: SparkSession, data_dir: str,
                          k: int = graph.TOP_PARTNERS) -> DataFrame:
    """Each tag's ``k`` most frequent co-occurring tags, for related-tag lists."""
    return graph.top_pairs_per_tag(_pairs(spark, data_dir), k)


def tag_artist_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean artists and their listeners per tag, each artist once per tag."""
    return graph.tag_artist_counts(_clean(spark, data_dir))


def tag_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of tags in the pair graph, for genre clustering."""
    checkpoint_dir(spark)
    return graph.tag_components(_pairs(spark, data_dir))


def genre_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres: groups of tags that go together far more than chance."""
    checkpoint_dir(spark)
    return communities.genre_communities(_pairs(spark, data_dir))


def seed_tag_cover_job(spark: SparkSession, data_dir: str, margin_pct: int = cover.MARGIN_PCT) -> DataFrame:
    """Few seed tags that together reach every tagged artist, best first."""
    checkpoint_dir(spark)
    return cover.seed_tag_cover(_clean(spark, data_dir), margin_pct)


def approx_tag_co_occurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair artist counts for very large catalogues, pruning rare tags first."""
    checkpoint_dir(spark)
    return graph.approx_tag_co_occurrence(_clean(spark, data_dir))


# -- log analytics ------------------------------------------------------------

def tier_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of clean artists per popularity tier."""
    return catalog.tier_distribution(_clean(spark, data_dir))


def name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity keys seen under more than one exact spelling in the log."""
    return catalog.name_variants(_raw(spark, data_dir))


def discovery_tag_yield_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean artists and listeners brought in by each crawl discovery tag."""
    return catalog.discovery_tag_yield(_clean(spark, data_dir))


def approx_tag_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct artists ever observed with each tag in the whole log."""
    checkpoint_dir(spark)
    return catalog.approx_tag_reach(_raw(spark, data_dir))


def listener_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners at each artist's first and last eligible observation."""
    return catalog.listener_growth(_raw(spark, data_dir))


def history_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener drift and tag changes between consecutive observations of an artist."""
    return catalog.history_changes(_raw(spark, data_dir))


# -- runs and snapshot checks -------------------------------------------------

def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counters of each run recomputed from the log."""
    return runs.run_summary(_raw(spark, data_dir))


def reconcile_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit log against snapshot log: missing, repeated and disagreeing audit rows."""
    return runs.reconcile_runs(_raw(spark, data_dir), read_table(spark, data_dir, "pipeline_runs"))


def run_configs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed settings of each run, flagging runs off the production settings."""
    return runs.run_configs(read_table(spark, data_dir, "pipeline_runs"))


def daily_run_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, successes, empty runs and rows written per UTC day."""
    return runs.daily_run_stats(read_table(spark, data_dir, "pipeline_runs"))


def duplicate_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, snapshot rows written more than once and their extra copies."""
    return runs.duplicate_snapshots(_raw(spark, data_dir))


def validate_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the log: valid rows once each to the conformed log, rejects to quarantine."""
    root = table_root(spark)
    checked = runs.checked_snapshots(_raw(spark, data_dir))
    path = publish_version(checked, root, "artists_raw_checked")
    checked = spark.read.parquet(path)
    publish_version(checked.filter("reason IS NULL").drop("reason"), root, "artists_raw_conformed")
    publish_version(checked.filter("reason IS NOT NULL"), root, "artists_raw_quarantine")
    return checked.selectExpr("row_seq", "reason IS NULL AS valid", "reason")


# -- landed responses ---------------------------------------------------------

def usable_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed request, the deciding attempt and whether it yielded data."""
    return _usable(spark, data_dir)


def validate_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid responses to a validated table, invalid ones with their reason to quarantine."""
    root = table_root(spark)
    checked = resp.checked_responses(read_table(spark, data_dir, "api_responses"))
    path = publish_version(checked, root, "api_responses_checked")
    checked = spark.read.parquet(path)
    publish_version(checked.filter("reason IS NULL").drop("reason"), root, "api_responses_valid")
    publish_version(checked.filter("reason IS NOT NULL"), root, "api_responses_quarantine")
    return checked.selectExpr("response_id", "reason IS NULL AS valid", "reason")


def response_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and API method: requests, attempts, retries and outcomes."""
    return resp.response_errors(read_table(spark, data_dir, "api_responses"))


def parse_artist_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed artist profiles from usable artist.getInfo answers."""
    return _profiles(spark, data_dir)


def seed_tags_job(spark: SparkSession, data_dir: str,
                  pages: int = resp.TOP_TAGS_PAGES) -> DataFrame:
    """Ordered distinct seed tags of each run from the top-tags pages."""
    return resp.seed_tags(_usable(spark, data_dir), pages)


def seed_artists_job(spark: SparkSession, data_dir: str,
                     pages: int = resp.CHART_PAGES) -> DataFrame:
    """Chart seed snapshot rows of each run from the chart pages."""
    return resp.seed_artists(_usable(spark, data_dir), pages)


def tag_artist_edges_job(spark: SparkSession, data_dir: str,
                         width: int = resp.ARTISTS_PER_TAG) -> DataFrame:
    """Ranked tag -> artist edges from the per-tag top lists."""
    return resp.tag_artist_edges(_usable(spark, data_dir), width)


def name_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested artist names answered under another canonical name."""
    return resp.name_corrections(_profiles(spark, data_dir))


# -- change detection ---------------------------------------------------------

def load_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known name, listeners and tags per lower-cased name, for change detection."""
    return refresh.load_baseline(_raw(spark, data_dir))


def _refresh_inputs(spark, data_dir, run_id):
    responses = read_table(spark, data_dir, "api_responses")
    run_id = run_id or refresh.newest_response_run(responses)
    profiles = resp.parse_artist_info(resp.usable_responses(responses))
    return refresh.load_baseline(_raw(spark, data_dir)), profiles, run_id


def detect_changes_all_job(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           drift: float = refresh.DRIFT) -> DataFrame:
    """Refresh rows for every known artist whose profile in the run changed."""
    baseline, profiles, run_id = _refresh_inputs(spark, data_dir, run_id)
    return refresh.detect_changes(baseline, profiles, run_id, drift)


def detect_changes_sampled_job(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               n: int = refresh.SAMPLE_SIZE,
                               seed: int = refresh.SAMPLE_SEED) -> DataFrame:
    """Refresh rows for a seeded uniform sample of known artists."""
    baseline, profiles, run_id = _refresh_inputs(spark, data_dir, run_id)
    return refresh.detect_changes_sampled(baseline, profiles, run_id, n, seed)


# -- embeddings ---------------------------------------------------------------

def _stored(spark, data_dir):
    return read_table(spark, data_dir, "artist_embeddings")


def _embedding_table(data_dir: str) -> str:
    """Each catalogue has its own table, so that jobs on several do not mix them up."""
    return f"{EMBEDDING_TABLE}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def current_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding table as the last job published it; before the first, the landed one."""
    published = read_current(spark, table_root(spark), _embedding_table(data_dir), ARTIST_EMBEDDINGS)
    return _stored(spark, data_dir) if published is None else published


def embed_text_job(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Bio vectors of every clean artist with a bio, keyed by name and bio hash."""
    src = embeddings.bio_sources(_clean(spark, data_dir))
    out = embeddings.embed_text(src, "bio_summary", encoder, "bio_embedding")
    return out.selectExpr("artist_name", "new_hash AS bio_hash", "bio_embedding")


def embedding_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge action (insert, update, keep, untouched) of every bio source and stored vector."""
    return embeddings.embedding_plan(_clean(spark, data_dir), _stored(spark, data_dir))


def bootstrap_embeddings_job(spark: SparkSession, data_dir: str, now=None,
                             encoder=None) -> DataFrame:
    """Embed clean artists without a stored vector and append them to the embedding table.

    The new rows are written once (so the encoder runs once), then a new
    version of the table (stored rows plus new rows) is published. Returns
    the appended rows; running it again over the published table adds none.
    """
    now = resolve_now(spark, now)
    before = current_embeddings(spark, data_dir)
    new_rows = embeddings.bootstrap_embeddings(_clean(spark, data_dir), before, now, encoder)
    root = table_root(spark)
    path = append_rows(new_rows, root, f"{EMBEDDING_TABLE}_appended")
    appended = spark.read.schema(ARTIST_EMBEDDINGS).parquet(path)
    publish_version(before.unionByName(appended), root, _embedding_table(data_dir))
    return appended


def sync_embeddings_job(spark: SparkSession, data_dir: str, now=None,
                        encoder=None) -> DataFrame:
    """Weekly merge into the table that the last job left; the new version is published only once fully written."""
    now = resolve_now(spark, now)
    checkpoint_dir(spark)
    merged = embeddings.sync_embeddings(_clean(spark, data_dir), current_embeddings(spark, data_dir),
                                        now, encoder)
    return spark.read.schema(ARTIST_EMBEDDINGS).parquet(
        publish_version(merged, table_root(spark), _embedding_table(data_dir)))


def invalid_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors or hashes that cannot be used, with the first failed rule."""
    return embeddings.invalid_embeddings(_stored(spark, data_dir))


def similar_artists_job(spark: SparkSession, data_dir: str,
                        k: int = embeddings.TOP_K) -> DataFrame:
    """Exact ``k`` nearest artists by bio-vector cosine for every usable artist."""
    return embeddings.similar_artists(_stored(spark, data_dir), k)


# -- quality ------------------------------------------------------------------

def quality_metrics_job(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Measure the four metrics and append them to the metric results table."""
    now = resolve_now(spark, now)
    raw = _raw(spark, data_dir)
    metrics = quality.quality_metrics(raw, clean.clean_artists(raw), now)
    path = append_rows(metrics, table_root(spark), METRIC_TABLE)
    return spark.read.schema(quality.METRIC_ROW).parquet(path)


def freshness_gate_job(spark: SparkSession, data_dir: str, now=None,
                       hours: int = quality.FRESHNESS_HOURS) -> DataFrame:
    """Verdict: did some run succeed within the last ``hours`` before ``now``."""
    return quality.freshness_gate(read_table(spark, data_dir, "pipeline_runs"),
                                  resolve_now(spark, now), hours)


def metric_gate_job(spark: SparkSession, data_dir: str,
                    last: int = quality.GATE_WINDOW) -> DataFrame:
    """Verdict on the newest duplicate-artist measurement among the newest results."""
    return quality.metric_gate(read_table(spark, data_dir, "metric_results"), last)


def latest_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent value of each metric on each table, for monitoring."""
    return quality.latest_metrics(read_table(spark, data_dir, "metric_results"))


def table_profile_job(spark: SparkSession, data_dir: str,
                      min_rows: int = quality.MIN_ROWS) -> DataFrame:
    """Row and column counts per table with the minimum-row-count rule."""
    # Read without the declared schema, as a table may have more columns than that.
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in ("artists_raw", "pipeline_runs", "artist_embeddings")}
    tables["clean_artists"] = _clean(spark, data_dir)
    return quality.table_profile(tables, min_rows)


def similar_artists_approx_job(spark: SparkSession, data_dir: str,
                               k: int = embeddings.TOP_K) -> DataFrame:
    """Approximate ``k`` nearest artists for the whole catalogue."""
    checkpoint_dir(spark)
    return embeddings.similar_artists_approx(_stored(spark, data_dir), k)


def tag_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reach of every tag, for genre trend reports."""
    return catalog.tag_trends(_raw(spark, data_dir))


def genre_clusters_job(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Connected tag groups with their size and most carried tags."""
    checkpoint_dir(spark)
    c = _clean(spark, data_dir)
    pairs = graph.tag_co_occurrence(c)
    return graph.genre_clusters(graph.tag_components(pairs), graph.tag_artist_counts(c), top)


def tag_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related tags: Jaccard similarity of tag pairs by shared clean artists."""
    c = _clean(spark, data_dir)
    return graph.tag_similarity(graph.tag_co_occurrence(c), graph.tag_artist_counts(c))


def catalogue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists first observed in each run."""
    return catalog.catalogue_growth(_raw(spark, data_dir))


# -- the past, rebuilt from the log -------------------------------------------

def artist_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the clean table, to read it as of any past run."""
    return history.artist_versions(_raw(spark, data_dir))


def metric_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics after every past run; those not stored yet are appended to the metric results."""
    root = table_root(spark)
    path = publish_version(history.metric_history(_raw(spark, data_dir)), root, "metric_history")
    measured = spark.read.schema(quality.METRIC_ROW).parquet(path)
    key = ["metric_name", "table_name", "measurement_time"]
    stored = (read_appended(spark, root, METRIC_TABLE, quality.METRIC_ROW).select(*key)
              .unionByName(read_table(spark, data_dir, "metric_results").select(*key)))
    append_rows(measured.join(stored, key, "left_anti").select(*measured.columns), root, METRIC_TABLE)
    return measured


def backfill_embeddings_job(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Rebuild the embedding table from the log as all weekly merges would have left it, and publish it."""
    rebuilt = history.replay_embedding_merges(_raw(spark, data_dir), encoder)
    return spark.read.parquet(publish_version(rebuilt, table_root(spark), _embedding_table(data_dir)))


def refresh_plan_job(spark: SparkSession, data_dir: str, now=None, size: int = refresh.SAMPLE_SIZE,
                     seed: int = refresh.SAMPLE_SEED) -> DataFrame:
    """The known artists that the next run should check again."""
    return refresh.refresh_plan(_raw(spark, data_dir), resolve_now(spark, now), size, seed)


def tag_set_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists that two tags reach together and in common, by year, from the stored summaries of all runs.

    Summaries of runs that have none yet are made first; the log's older runs are not read for them.
    """
    root, table = table_root(spark), f"tag_summaries/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    known = read_appended(spark, root, table, TAG_SUMMARIES).select("run_id").distinct()
    append_rows(reach.tag_summaries(_raw(spark, data_dir).join(known, "run_id", "left_anti")), root, table)
    return reach.tag_set_reach(read_appended(spark, root, table, TAG_SUMMARIES), _pairs(spark, data_dir))


def resolve_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings that belong to one artist, to find duplicates that the clean table keeps."""
    checkpoint_dir(spark)
    return identity.resolve_artists(_raw(spark, data_dir), resp.name_corrections(_profiles(spark, data_dir)))


def suggest_tags_job(spark: SparkSession, data_dir: str, min_votes: int = identity.MIN_VOTES) -> DataFrame:
    """Genre tags for untagged clean artists, from the artists with the most similar bios."""
    checkpoint_dir(spark)
    table = stored(_clean(spark, data_dir).select("artist_name", "tags"))
    vectors = stored(embeddings.usable_vectors(_stored(spark, data_dir)))
    # Only artists without tags ask for their neighbours.
    asking = vectors.join(identity.untagged(table), "artist_name", "left_semi")
    near = embeddings.rank_neighbors(embeddings.exact_neighbors_of(asking, vectors), embeddings.TOP_K)
    return identity.suggest_tags(table, near, min_votes)
