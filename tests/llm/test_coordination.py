"""Tests that jobs limit driver overhead: task counts, plan sizes and collected results."""

import uuid
import weakref

import pytest
from pyspark.sql import functions as F

from ledgerfold.llm import domains, language, mixing, simhash
from ledgerfold.llm.graph import connected_components
from ledgerfold.llm.language import train_language_model
from ledgerfold.llm.mixing import fit_sampling_rates


def make_chain_edges(spark, num_edges: int, num_partitions: int):
    return spark.range(0, num_edges, 1, num_partitions).selectExpr(
        "id AS left", "id + 1 AS right"
    )


def stage_task_counts(spark, action) -> list[int]:
    """Call ``action`` and return the task count of each stage it runs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]


def make_soft_memberships(spark):
    return spark.range(0, 400, 1, 2).selectExpr(
        "id", "10 AS n_tokens", "array(id / 400, 1 - id / 400) AS posterior"
    )


def test_connected_components_truncates_lineage(spark):
    components_df = connected_components(make_chain_edges(spark, 12, 4))

    assert "Join" not in components_df._jdf.queryExecution().optimizedPlan().toString()
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [13]


def test_path_compression_flattens_chain_across_partitions(spark):
    edges_df = simhash._compress_paths(make_chain_edges(spark, 100, 20))

    assert sorted(map(tuple, edges_df.collect())) == [
        (node, 0) for node in range(1, 101)
    ]


def test_partitioned_path_compression_preserves_connectivity(spark, alone, monkeypatch):
    monkeypatch.setattr(simhash, "_PAIRS_IN_MEMORY", 40)

    edges_df = simhash._compress_paths(make_chain_edges(spark, 100, 20))

    component_sizes_df = connected_components(edges_df).groupBy("component").count()
    assert edges_df.rdd.getNumPartitions() == 3
    assert [row["count"] for row in component_sizes_df.collect()] == [101]


def test_rate_fitting_uses_default_parallelism_for_small_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    memberships_df = spark.range(0, 400, 1, 3 * parallelism).selectExpr(
        "10 AS n_tokens", "IF(id % 4 = 0, array(1D, 0D), array(0D, 1D)) AS posterior"
    )

    rates_df = fit_sampling_rates(memberships_df, [0.5, 0.5])

    assert rates_df.rdd.getNumPartitions() == parallelism
    assert (
        abs(rates_df.agg(F.sum(F.col("rate") * F.col("posterior")[0])).first()[0] - 200)
        < 1
    )


def test_training_sample_is_collected_in_small_batches(spark, alone, monkeypatch):
    # Synthetic test text.
    docs_df = spark.range(1_000).selectExpr(
        "IF(id % 2 = 0, 'en', 'de') lang", "'word ' || id text"
    )
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)

    train_language_model(docs_df, max_examples=900)

    batch_sizes = [
        len(batch) for table in collected_tables for batch in table.to_batches()
    ]
    assert sum(batch_sizes) == 900 and max(batch_sizes) <= 150


@pytest.mark.parametrize("module", [language, domains], ids=["language", "domains"])
def test_training_sample_memory_is_released(spark, alone, monkeypatch, module):
    # Synthetic test text.
    docs_df = spark.range(40).selectExpr(
        "id doc_id", "IF(id < 20, 'en', 'de') lang", "'w' || id text"
    )
    first_rows = module.first_rows
    release_memory = module.release_memory
    sample_refs = []
    alive_at_release = []

    class Sample(list):
        pass

    def spy_first_rows(*args):
        sample = Sample(first_rows(*args))
        sample_refs.append(weakref.ref(sample))
        return sample

    def spy_release_memory(session):
        alive_at_release.extend(ref() is not None for ref in sample_refs)
        release_memory(session)

    monkeypatch.setattr(module, "first_rows", spy_first_rows)
    monkeypatch.setattr(module, "release_memory", spy_release_memory)

    train_language_model(docs_df)
    domains.train_domain_model(docs_df, docs_df.selectExpr("doc_id", "lang AS domain"))

    assert alive_at_release == [False]


def test_fitting_steps_avoid_shuffle_for_small_input(spark, alone):
    task_counts = stage_task_counts(
        spark, lambda: fit_sampling_rates(make_soft_memberships(spark), [0.8, 0.2])
    )

    assert len(task_counts) > 6
    assert task_counts.count(1) >= 2 * task_counts.count(2)


@pytest.mark.parametrize(
    ("weights", "most_steps"),
    [([0.6, 0.4], 200), ([1, 0], 200), ([0.8, 0.2], 7)],
    ids=["targets met", "targets out of reach", "steps used up"],
)
def test_filtering_on_rate_does_not_recompute_fitting_steps(
    spark, alone, monkeypatch, weights, most_steps
):
    monkeypatch.setattr(mixing, "_MAX_STEPS", most_steps)
    rates_df = fit_sampling_rates(make_soft_memberships(spark), weights)

    upsampled_df = rates_df.filter("rate > 1")

    assert (
        upsampled_df._jdf.queryExecution().optimizedPlan().toString().count("least(")
        == 0
    )
    assert (
        0 < upsampled_df.count() == sum(row["rate"] > 1 for row in rates_df.collect())
    )


def test_rates_are_independent_of_task_count(spark, alone, monkeypatch):
    def fit_rates():
        return dict(
            fit_sampling_rates(make_soft_memberships(spark), [0.8, 0.2])
            .select("id", "rate")
            .collect()
        )

    single_task_rates = fit_rates()
    monkeypatch.setattr(mixing, "ROWS_PER_TASK", 100)

    assert fit_rates() == pytest.approx(single_task_rates)


def test_deduplicating_small_input_uses_fewer_tasks_than_shuffle_partitions(
    session, alone
):
    num_partitions = 5 * session.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic test text.
    docs_df = session.range(60).selectExpr("id AS doc_id", "'word ' || id % 20 AS text")
    results = []

    task_counts = stage_task_counts(
        session, lambda: results.append(simhash.drop_near_duplicates(docs_df))
    )

    assert max(task_counts) < num_partitions
    assert sorted(row["doc_id"] for row in results[0].collect()) == list(range(20))
