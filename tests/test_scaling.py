"""Tests for the physical plan shapes and shared storage rules needed to scale to large inputs."""

import re
import threading
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodwire.functions import stemming
from moodwire.models import passes, subjects
from moodwire.operators import health, joins, roc, vocabulary
from moodwire.plans import all_queries, text
from moodwire.sources import files, tables
from moodwire.workspace import (
    SHARED_FOLDER_SETTING,
    cached,
    materialized,
    create_temp_folder,
    scratch_space,
    get_shared_folder,
    stored_by_task,
)
from tests.rows import assert_same, collect_rows

QUERIES = all_queries()
# Queries that neither fit a model nor start a stream.
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("intake", "corpus", "evaluation", "dashboard"))
]
# These queries end in an unpartitioned window over one row per minute or per model.
GLOBAL_SORT_QUERIES = {"batch_diagnostics", "model_auc_ranking"}


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_nodes(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_cross_joins_and_unexpected_single_partitions(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert ("SinglePartition" in plan) == (name in GLOBAL_SORT_QUERIES)


def test_scoring_uses_one_arrow_eval_and_no_shuffle(plan_of):
    plan = plan_of("score_posts")
    assert (count_nodes(plan, "ArrowEvalPython"), count_nodes(plan, "Exchange")) == (
        1,
        0,
    )
    assert "ReadSchema: struct<line_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "name", ["parse_wire_lines", "feed_intake_counts", "batch_diagnostics"]
)
def test_each_line_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_reports_prune_columns_and_push_down_filters(plan_of):
    assert "ReadSchema: struct<session_id:string,label:int>" in plan_of(
        "sentiment_totals"
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan_of("activity_per_minute")


def test_ngram_vocabularies_reuse_materialized_counts(plan_of):
    assert "train_posts" not in plan_of("ngram_vocabulary")


@pytest.mark.parametrize(
    "name",
    ["view_sentiment", "keyword_sentiment", "roc_curve_thinned", "stream_city_monitor"],
)
def test_results_match_when_lookup_is_too_large_to_broadcast(
    spark, small_dir, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, small_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.delattr(joins.F, "broadcast")
    assert_same(QUERIES[name](spark, small_dir), expected)


def test_skewed_join_key_is_spread_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(300_000, numPartitions=16).withColumn("key", key)
    joined_df = joins.join_summaries(df, df.groupBy("key").count(), ["key"])
    result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    skewed = result[result["key"] == 0]
    assert sorted(result["id"]) == list(range(300_000)) and set(skewed["count"]) == {
        100_000
    }
    assert skewed["task"].nunique() > 1


@pytest.mark.parametrize(
    "report, table, n_scans",
    [
        (roc.roc_curves, "holdout_scores", 1),
        (health.latency_series, "session_batches", 2),
    ],
)
def test_running_totals_aggregate_their_source_once(
    spark, tiny_dir, report, table, n_scans
):
    df = tables.read_table(spark, tiny_dir, table)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    report(df.mapInArrow(count_rows, df.schema)).collect()
    assert n_rows_read.value == n_scans * df.count()


def test_training_task_size_is_bounded():
    for n_bytes in (1, 10**9, 10**14):
        assert (
            n_bytes / passes.task_count(n_bytes, 4 * 1024**2) <= passes.MAX_TASK_BYTES
        )


def test_task_size_limit_does_not_change_ngram_counts(spark, tiny_dir, monkeypatch):
    expected = collect_rows(text.ngram_vocabulary(spark, tiny_dir))
    n_tasks = []
    rank = text.rank_terms

    def spy_rank_terms(posts, sizes):
        n_tasks.append(posts.rdd.getNumPartitions())
        return rank(posts, sizes)

    monkeypatch.setattr(passes, "MAX_TASK_TEXT_BYTES", 16_000)
    monkeypatch.setattr(text, "rank_terms", spy_rank_terms)
    assert_same(text.ngram_vocabulary(spark, tiny_dir), expected)
    assert n_tasks[0] > 2


def test_fits_run_sequentially_when_cache_budget_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(passes, "DEFAULT_FIT_CACHE_BYTES", 10)
    thread_ids = passes.fit_concurrently(
        spark.range(1_000), lambda _: threading.get_ident(), range(9)
    )
    assert len(set(thread_ids)) == 1


def test_repartition_if_small_skips_large_inputs(spark, monkeypatch):
    df = spark.range(1)
    monkeypatch.setattr(tables.files, "size_up_to", lambda *_, **__: 10**12)
    assert tables.repartition_if_small(df, "huge") is df


def test_temp_folders_are_created_under_shared_folder(spark):
    assert create_temp_folder(spark, "trial").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING) + "/"
    )


def test_scratch_space_deletes_only_tables_created_in_its_scope(spark):
    before_df = materialized(spark.range(1))
    with scratch_space(spark):
        scoped_df = materialized(spark.range(1))
    stored_dfs = [before_df, scoped_df, materialized(spark.range(1))]
    assert [files.exists(spark, df.inputFiles()[0]) for df in stored_dfs] == [
        True,
        False,
        True,
    ]


def test_stored_by_task_preserves_partition_sizes(spark):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    with stored_by_task(spark.range(100 * n_tasks, numPartitions=n_tasks)) as df:
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sizes == [100] * n_tasks
    assert spark.conf.getAll == original_conf and not files.exists(
        spark, df.inputFiles()[0]
    )


def test_shared_folder_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(3)) as outer_df:
        with cached(spark.range(3)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_worker_caches_stems_across_models_and_batches(monkeypatch):
    stem_calls, stem = [], stemming.stem_word
    monkeypatch.setattr(
        stemming, "stem_word", lambda word: stem_calls.append(word) or stem(word)
    )
    monkeypatch.setattr(stemming.F, "arrow_udf", lambda _: lambda func: func)
    unchanged = ["#tags", "@names", "is", "cafés", "lines\n", "", None]
    for _ in range(3):
        stems = stemming.stem_tokens(
            pa.array([["zorbings", *unchanged], [], ["zorbings"]])
        )
        assert stems.to_pylist() == [["zorb", *unchanged], [], ["zorb"]]
    assert stem_calls == ["zorbings"]
    assert stemming.stem_tokens(pa.array([["ab" * 30 + "s"]])).to_pylist() == [
        ["ab" * 30]
    ]
    assert stemming.stem_tokens(pa.array([[]], pa.list_(pa.string()))).to_pylist() == [
        []
    ]


def test_lda_task_count_is_a_multiple_of_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    n_tasks = []
    fit = subjects.fit_allocation

    def spy_fit_allocation(estimator, vectors):
        n_tasks.append((vectors.rdd.getNumPartitions(), vectors.count()))
        return fit(estimator, vectors)

    monkeypatch.setattr(passes, "task_count", lambda *_: cores + 1)
    monkeypatch.setattr(subjects, "fit_allocation", spy_fit_allocation)
    posts = spark.range(500).select((F.col("id") % 50).cast("string").alias("text"))
    subjects.fit_subjects(posts, [], n_passes=0)
    assert [(n % cores, n_posts) for n, n_posts in n_tasks] == [(0, 500)]
    assert passes.round_tasks_to_cores(13, 13 * passes.MAX_TASK_BYTES, cores=12) == 24


def count_terms_per_reducer(spark, monkeypatch, n_tasks):
    """Rank 2,000 synthetic terms per input partition and return each reducer's term count."""
    sizes = []
    term = F.sha2(F.col("id").cast("string"), 256)

    def spy_materialized(counts):
        df = materialized(counts.withColumn("task", F.spark_partition_id()))
        sizes.extend(
            n for _, n in df.dropna(subset="term").groupBy("task").count().collect()
        )
        return df.drop("task")

    monkeypatch.setattr(vocabulary, "materialized", spy_materialized)
    posts = spark.range(2_000 * n_tasks, numPartitions=n_tasks).select(
        F.array(term).alias("terms")
    )
    assert vocabulary.rank_terms(posts, {"terms": 10}, min_posts=1).count() == 10
    assert sum(sizes) == 2_000 * n_tasks
    return sizes


@pytest.mark.parametrize("n_tasks", [6, 24])
def test_terms_per_reducer_do_not_grow_with_corpus_size(spark, monkeypatch, n_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_conf = session.conf.getAll
    assert max(count_terms_per_reducer(session, monkeypatch, n_tasks)) < 2_500
    assert session.conf.getAll == original_conf


def test_aqe_does_not_coalesce_term_counts_into_large_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    original_conf = session.conf.getAll
    monkeypatch.setattr(vocabulary, "_TASK_COUNT_BYTES", 200_000, raising=False)
    assert max(count_terms_per_reducer(session, monkeypatch, 24)) < 2_500
    assert session.conf.getAll == original_conf
