"""Document quality scoring based on the fraction of text in high-quality lines.

A linear-chain conditional random field (CRF) labels each line using its own features and those of
its neighbours. A document's score is the length-weighted mean of its lines' marginal probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from gradatlas.llm.chain_crf import ChainCrf, ChainBatch
from gradatlas.llm.fitting import sample_distinct_texts, sample_labelled_documents
from gradatlas.llm.line_features import extract_line_features
from gradatlas.llm.texts import sizes_to_offsets, apply_score_udf, iter_batch_slices
from gradatlas.runtime.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class QualityModel:
    crf: ChainCrf

    def score(self, text: Column) -> Column:
        """Score each text from 0 to 1 using all its lines. Null, empty or blank text scores 0."""
        return apply_score_udf(
            lambda texts: self.crf.document_scores(extract_line_features(texts)[2]),
            text,
        )

    def label_lines(self, documents: DataFrame) -> DataFrame:
        """Return one row per non-blank line with its predicted quality label.

        The columns are ``doc_id``, zero-based ``number``, trimmed ``line``, ``marginal`` and
        ``good``. Each input row is labelled independently, regardless of its id.
        """
        texts_df = documents.select(col("doc_id").cast("bigint"), "text")
        schema = "doc_id bigint, number bigint, line string, marginal double"
        return texts_df.mapInArrow(self._label, schema).withColumn(
            "good", col("marginal") >= 0.5
        )

    def _label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                lines, line_numbers, chains = extract_line_features(
                    batch["text"][batch_slice]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(chains.owners),
                        "number": line_numbers,
                        "line": lines,
                        "marginal": self.crf.line_scores(chains),
                    }
                )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    max_training_bytes: int = 12 << 20,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a quality model to ``labels`` (``doc_id``, ``label``), where 1 marks a good document.

    The training sample is drawn from at most ``max_labelled`` documents, deduplicated by text and
    capped at roughly ``max_training_bytes``. Null ids and labels are ignored, conflicting labels
    are averaged, and other columns are never read. With no labels, every line scores 0.5.
    """
    with scratch_scope(documents.sparkSession):
        labelled_df = materialize(
            sample_labelled_documents(documents, labels, max_labelled)
        )
        sample_df = sample_distinct_texts(labelled_df, max_training_bytes)
        examples = (
            sample_df.withColumn("order", xxhash64("text"))
            .mapInArrow(
                _build_training_examples, "order long, label double, lines array<float>"
            )
            .toArrow()
            .sort_by("order")
        )
    values_per_line = 1 + extract_line_features(pa.array([""]))[2].features.shape[1]
    line_matrix = (
        pc.list_flatten(examples["lines"])
        .to_numpy()
        .astype(float)
        .reshape(-1, values_per_line)
    )
    line_counts = pc.list_value_length(examples["lines"]).to_numpy() // values_per_line
    chains = ChainBatch(
        line_matrix[:, 1:],
        line_matrix[:, 0],
        np.repeat(np.arange(len(line_counts)), line_counts),
        len(line_counts),
    )
    return QualityModel(ChainCrf.fit(chains, examples["label"].to_numpy(), penalty))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each text as one flat list of per-line lengths and features."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            chains = extract_line_features(batch["text"][batch_slice])[2]
            line_matrix = np.column_stack([chains.lengths, chains.features]).astype(
                np.float32
            )
            offsets = (
                sizes_to_offsets(np.bincount(chains.owners, minlength=chains.size))
                * line_matrix.shape[1]
            )
            flattened_lines = pa.ListArray.from_arrays(offsets, line_matrix.ravel())
            yield batch[batch_slice].select(["order", "label"]).append_column(
                "lines", flattened_lines
            )
