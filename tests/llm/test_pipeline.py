"""Pipeline tests on a synthetic corpus with toxic texts, exact duplicates and near-duplicates."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gradatlas.runtime.scratch import materialize
from tests.llm.corpus import SCHEMA, documents, generate_prose, add_conflicting_columns
from tests.support import make_arrow_table, assert_rows_equal, collect_tuples

CLEAN = range(300)
TOXIC = range(300, 340)
COPIES = range(400, 430)
NEAR_COPIES = range(500, 530)


def make_corpus_rows():
    random = Random(6)
    texts = {n: generate_prose(random, 150) for n in CLEAN}
    texts |= {
        n: generate_prose(random, 100) + " You stupid, worthless idiot." for n in TOXIC
    }
    texts |= {n: texts[n % 10].upper() for n in COPIES}
    texts |= {n: f"{texts[n % 20]} Page {n}." for n in NEAR_COPIES}
    rows = [(n, text, "en", "web" if n % 4 else "books") for n, text in texts.items()]
    edge_cases = [
        (600, None),
        (601, ""),
        (602, generate_prose(random, 30_000)),
        (None, "No id."),
        rows[50],
    ]
    return rows + edge_cases


def write_corpus(data_dir, rows) -> str:
    labels = [(n, int(n in TOXIC)) for n, *_ in rows[:340:2]]
    pq.write_table(make_arrow_table(SCHEMA, rows), data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), make_corpus_rows())
    stage_outputs = {
        "input": (docs := add_conflicting_columns(documents(spark, make_corpus_rows())))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        docs.dtypes == results["input"].dtypes for docs in list(results.values())[:-1]
    )


@pytest.mark.parametrize(
    ("stage", "others"),
    [
        ("toxicity", [*COPIES, *NEAR_COPIES, 601, 50]),
        ("exact_dedup", NEAR_COPIES),
        ("jaccard_join", []),
    ],
)
def test_each_filter_removes_only_targeted_documents(results, stage, others):
    assert_rows_equal(
        results[stage].select("doc_id"),
        [(n,) for n in (*CLEAN, 600, 602, None, *others)],
    )


def test_mixing_upweights_small_source_and_all_sampled_documents_are_packed(results):
    sources = dict(collect_tuples(results["mixing"].select("doc_id", "source")))
    books_count, web_count = (
        list(sources.values()).count(source) for source in ("books", "web")
    )
    assert books_count / 75 > 1.3 * web_count / 225 > 0.3
    assert_rows_equal(
        results["packing"].filter("piece = 0").select("doc_id"), zip(sources)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path, [])), [])
