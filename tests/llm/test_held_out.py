"""Evaluate the toxicity and quality classifiers on held-out labels from the sample data."""

import os
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradatlas.llm.queries import run_quality_scores, run_toxicity_scores
from gradatlas.sources.tables import table_path
from tests.support import read_records


@pytest.mark.parametrize(
    ("query", "name", "folds", "fold", "threshold"),
    [
        (run_toxicity_scores, "toxic", 5, 0, 0.5),
        (run_quality_scores, "quality", 4, 2, 0.7),
    ],
)
def test_predicts_true_labels_when_held_out_labels_are_flipped(
    spark, sample_folder, tmp_path, query, name, folds, fold, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    data_dir = os.path.join(sample_folder, "sf0.1")
    true_labels = {row["doc_id"]: row[name] for row in read_records(data_dir, "labels")}
    flipped_labels = [
        label ^ is_held_out(doc_id) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), name: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    os.symlink(table_path(data_dir, "documents"), table_path(tmp_path, "documents"))

    results = query(spark, str(tmp_path)).toPandas()
    assert len(results) == 10_000 and results.score.between(0, 1).all()
    assert (results.held_out == results.doc_id.map(is_held_out)).all()
    assert (results.predicted == (results.score >= threshold)).all()
    results = (
        results[results.held_out].assign(label=results.doc_id.map(true_labels)).dropna()
    )
    assert (results.predicted == results.label).groupby(
        results.label
    ).mean().min() > 0.9
    assert (results.predicted == results.label).mean() > 0.98
