"""Test that results are unchanged when shuffle output is lost mid-stage, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from random import Random
from threading import Event

import pytest
from pyspark.sql.functions import length, lit

from gradatlas.llm.exact_dedup import exact_duplicates
from gradatlas.llm.jaccard_join import near_duplicate_groups
from gradatlas.llm.packing import pack
from gradatlas.llm.sharding import assign_shards
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.session import settings
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_rows_equal, collect_tuples

OPERATORS = {
    "exact_dedup": exact_duplicates,
    "sharding": lambda df: assign_shards(df, shards=5),
    "packing": lambda df: pack(
        df.select("doc_id", lit(0).alias("piece"), length("text").alias("length")), 1024
    ),
    "jaccard_join": near_duplicate_groups,
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return distinct texts, near-duplicates of some of them, and one heavily duplicated row."""
    random = Random(9)
    texts = [generate_prose(random, 60) for _ in range(300)]
    texts += [f"{texts[n % 10]} Page {n}." for n in range(100)]
    return materialize(documents(spark, [*enumerate(texts), *[(7, texts[7])] * 200]))


@contextmanager
def losing_shuffles(spark):
    """Mark the host's shuffle output as lost once per job, while its final stage is running."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    jvm_context = spark.sparkContext._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    affected_jobs = set()

    def get_stages(job_id):
        return filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )

    def inject_failures():
        while not stop_event.wait(0.005):
            for job_id in set(tracker.getActiveJobsIds()) - affected_jobs:
                final_stage = max(get_stages(job_id), default=None)
                if (
                    final_stage
                    and final_stage.numActiveTasks + final_stage.numCompletedTasks
                ):
                    jvm_context.dagScheduler().workerRemoved(
                        "worker", host, "made up for the test"
                    )
                    affected_jobs.add(job_id)

    more_tasks_than_cores = {
        "spark.sql.shuffle.partitions": str(3 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, more_tasks_than_cores), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield lambda: any(
                stage.currentAttemptId
                for job_id in [*affected_jobs]
                for stage in get_stages(job_id)
            )
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("name", OPERATORS)
def test_stage_retry_does_not_change_results(spark, corpus, name):
    expected = collect_tuples(OPERATORS[name](corpus))
    with losing_shuffles(spark) as any_stage_was_retried:
        for _ in range(3):
            assert_rows_equal(materialize(OPERATORS[name](corpus)), expected)
            if any_stage_was_retried():
                return
    pytest.skip("every stage ended before its input could be taken away")
