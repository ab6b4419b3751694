"""A toxicity classifier trained by weak supervision.

Lexicon- and pattern-based labelling functions vote on every document. A generative label model
estimates their accuracies and correlations from the vote patterns. Its posteriors then serve as
soft labels for a logistic regression, which also learns from words that no labelling function
covers. Manual labels are optional: they add mined lexicons to the labelling functions and provide
supervision for the label model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from gradatlas.llm.fitting import (
    sample_distinct_texts,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from gradatlas.llm.label_model import LabelModel
from gradatlas.llm.lexicon_mining import mine_lexicons
from gradatlas.llm.texts import sizes_to_offsets, apply_score_udf, iter_batch_slices
from gradatlas.llm.toxicity_voters import (
    NUM_HASHED_FEATURES,
    TextFeatures,
    LabellingFunctions,
)
from gradatlas.runtime.scratch import materialize, scratch_scope

_REGULARISATION_STRENGTH = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    ``weights`` holds the coefficients of the hashed word features, then those of the dense
    features, and finally the intercept.
    """

    voters: LabellingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text as a whole is toxic. Null text is treated as empty."""
        return apply_score_udf(self._score, text)

    def _score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_DesignMatrix(self.voters.features(texts)).times(self.weights))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_terms: int = 5_000,
    max_training_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a toxicity model to ``documents`` and possibly empty ``labels`` (``doc_id``, ``label``).

    Votes are counted over all documents. At most ``max_terms`` terms are mined from at most
    ``max_labelled`` labelled documents, and the regression is fitted to roughly
    ``max_training_bytes`` of deduplicated text. Rows with a null id or label are treated as
    unlabelled, null text is treated as empty, and other columns are ignored. With no documents,
    every score is 0.5.
    """
    texts_df = documents.select(coalesce("text", lit("")).alias("text"))
    with scratch_scope(documents.sparkSession):
        labelled_df = materialize(
            sample_labelled_documents(documents, labels, max_labelled)
        )
        voters = LabellingFunctions(mine_lexicons(labelled_df, max_terms))
        training_df = labelled_df.unionByName(texts_df, allowMissingColumns=True)
        label_model = _fit_label_model(training_df, voters)
    sample_df = sample_distinct_texts(texts_df, max_training_bytes)
    return ToxicityModel(
        voters, label_model, _fit_regression(sample_df, voters, label_model)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``. Each is scored on its text alone, in one scan."""
    return documents.filter(model.score(col("text")) < threshold)


def _fit_label_model(rows: DataFrame, voters: LabellingFunctions) -> LabelModel:
    """Fit the label model to aggregated vote counts.

    Only counts per vote pattern and label are collected to the driver. There are at most
    ``2 ** n`` patterns for ``n`` labelling functions.
    """

    @arrow_udf("bigint")
    def encode_votes(texts: pa.Array) -> pa.Array:
        bitmasks = [
            voters.votes(texts[batch_slice]) @ bit_values
            for batch_slice in iter_batch_slices(texts)
        ]
        return pa.array(np.concatenate([bit_values[:0], *bitmasks]))

    bit_values = 1 << np.arange(len(voters.names))
    pattern_counts = (
        rows.select(
            encode_votes("text").alias("votes"), F.round("label").alias("label")
        )
        .groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    votes = pattern_counts["votes"].to_numpy()[:, None] & bit_values > 0
    labels = pattern_counts["label"].fill_null(np.nan).to_numpy()
    return LabelModel.fit(
        votes, pattern_counts["count"].to_numpy(), labels, voters.guesses(votes)
    )


def _fit_regression(
    sample_df: DataFrame, voters: LabellingFunctions, label_model: LabelModel
) -> np.ndarray:
    examples = sample_df.mapInArrow(
        partial(_build_training_examples, voters=voters, label_model=label_model),
        "posterior double, measures array<double>, hashed array<int>",
    ).toArrow()
    num_dense_features = voters.features(pa.array([""])).measures.shape[1]
    hashed_features = examples["hashed"].combine_chunks()
    design_matrix = _DesignMatrix(
        TextFeatures(
            pc.list_flatten(examples["measures"])
            .to_numpy()
            .reshape(-1, num_dense_features),
            hashed_features.flatten().to_numpy().astype(np.int64),
            pc.list_parent_indices(hashed_features).to_numpy(),
        )
    )
    soft_labels = examples["posterior"].to_numpy()

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix.times(weights)
        loss = (np.logaddexp(0, log_odds) - soft_labels * log_odds).sum()
        gradient = design_matrix.transposed_times(sigmoid(log_odds) - soft_labels)
        return (
            loss + _REGULARISATION_STRENGTH / 2 * (weights @ weights),
            gradient + _REGULARISATION_STRENGTH * weights,
        )

    return minimise(
        compute_loss_and_gradient,
        np.zeros(NUM_HASHED_FEATURES + num_dense_features + 1),
    ).astype(np.float32)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
    voters: LabellingFunctions,
    label_model: LabelModel,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            texts = batch["text"][batch_slice]
            features = voters.features(texts)
            offsets = sizes_to_offsets(
                np.bincount(features.owners, minlength=len(texts))
            )
            yield pa.record_batch(
                {
                    "posterior": label_model.posterior(voters.votes(texts)),
                    "measures": list(features.measures),
                    "hashed": pa.ListArray.from_arrays(
                        offsets, features.hashed.astype(np.int32)
                    ),
                }
            )


class _DesignMatrix:
    """Sparse regression design matrix. Each text's hashed word features are L2-normalised."""

    def __init__(self, features: TextFeatures):
        self._hashed = features.hashed
        self._owners = features.owners
        self._dense = np.column_stack(
            [features.measures, np.ones(len(features.measures))]
        )
        self._scale = (
            np.maximum(np.bincount(self._owners, minlength=len(self._dense)), 1) ** -0.5
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self._owners, weights[self._hashed], len(self._dense)
        )
        return (
            sparse_product * self._scale + self._dense @ weights[NUM_HASHED_FEATURES:]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self._hashed, (residuals * self._scale)[self._owners], NUM_HASHED_FEATURES
        )
        return np.concatenate([sparse_product, residuals @ self._dense])
