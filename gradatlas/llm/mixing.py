"""Corpus sampling that meets target token shares by source, language and topic simultaneously.

Tokens are summed per cell, a combination of one class from each column. Iterative proportional
fitting (Deming and Stephan, 1940) then rescales the cell weights to each column's targets in turn
until they converge. A cell's weight, capped at 1, is the sampling probability of its documents.
Cells and targets remain DataFrames, so columns can have arbitrarily high cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    shiftrightunsigned,
    signum,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from gradatlas.functions.values import bind, array_literal
from gradatlas.llm.rows import unpack_row, pack_row
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.scratch import materialize, release

# Keywords used to infer a topic when the corpus has no topic column.
TOPIC_KEYWORDS = {
    "business": "bank company customers investors market price profit revenue",
    "health": "disease doctor hospital medical patients symptoms therapy treatment",
    "law": "contract copyright court law legal license licensed rights",
    "science": "experiment hypothesis molecules physics research species study theory",
    "sport": "championship coach league match players season team tournament",
    "technology": "api http https key password server software token",
}

_CELLS_PER_TASK = 100_000
_SWEEPS_PER_CONVERGENCE_CHECK = 5
_RANDOM_BITS = 53


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to ``tokens ** exponent``: 1 keeps the input mix, 0 is uniform."""

    exponent: float


# Relative class weights keyed by the class's string value, or a temperature rule to derive them.
MixtureTarget = Mapping[str | None, float] | TemperatureTarget


def with_tokens_and_topic(
    documents: DataFrame, topic_keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``tokens`` (word count plus an end token) and the ``topic`` with the most keyword matches.

    Ties go to the topic listed first. Text with no keywords, including null or empty text, is
    labelled ``general``.
    """
    keywords = {topic: words.split() for topic, words in topic_keywords.items()}
    all_keywords = array_literal(sorted(set().union(*keywords.values())), "string")

    def select_topic(matched_keywords: Column) -> Column:
        keywords_by_topic = array_literal([[], *keywords.values()], "array<string>")
        match_counts = transform(
            keywords_by_topic,
            lambda words: size(array_intersect(matched_keywords, words)),
        )
        best_position = array_position(match_counts, array_max(match_counts))
        return element_at(lit(["general", *keywords]), best_position.cast("int"))

    def build_profile(words: Column) -> Column:
        topic = bind(array_intersect(words, all_keywords), select_topic)
        return struct(
            (size(words).cast("bigint") + 1).alias("tokens"), topic.alias("topic")
        )

    text = lower(coalesce("text", lit("")))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    profiled_df = pack_row(documents, profile=bind(words, build_profile))
    return unpack_row(
        profiled_df, tokens=col("profile.tokens"), topic=col("profile.topic")
    )


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, MixtureTarget],
    token_share: float,
    seed: int = 0,
    tolerance: float = 0.002,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``sampled`` flag.

    In expectation, the sample contains ``token_share`` of the total ``tokens``, distributed across
    each column's classes according to ``targets``. Sampling is without replacement, so a class too
    small for its target is included in full. If targets conflict, the last column takes precedence.

    Null is treated as its own class. Classes without a weight are not sampled, and weights for
    absent classes are ignored. Null tokens count as 0. Sampling uses a hash of ``doc_id``, so rows
    with the same ID, including null, share a random value. Empty input returns no rows.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "mixing needs a target, and a token share above 0 and at most 1"
        )
    keys = [f"class_{i}" for i in range(len(targets))]
    key_columns = {
        key: _null_safe_join_key(col(name)) for key, name in zip(keys, targets)
    }
    keyed_df = pack_row(
        documents, tokens=zeroifnull("tokens").cast("double"), **key_columns
    )
    cells = materialize(keyed_df.groupBy(*keys).agg(F.sum("tokens").alias("tokens")))
    weighted_cells = _rake_weights(
        cells, dict(zip(keys, targets.values())), token_share, tolerance, max_sweeps
    )
    release(cells)

    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "row.doc_id"), 64 - _RANDOM_BITS
    )
    return unpack_row(
        skew_join(keyed_df, weighted_cells.select(*keys, "weight"), keys, "left"),
        probability=_sampling_probability(),
        sampled=random_bits / 2.0**_RANDOM_BITS < _sampling_probability(),
    )


def _rake_weights(
    cells: DataFrame,
    targets: Mapping[str, MixtureTarget],
    token_share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit each cell's ``weight`` until relative probability changes per sweep are within ``tolerance``.

    The single-task and distributed paths check convergence at the same interval, so both stop at
    the same sweep.
    """
    num_cells, total_tokens = cells.agg(count("*"), zeroifnull(F.sum("tokens"))).first()
    use_single_task = num_cells <= _CELLS_PER_TASK
    token_budget = token_share * total_tokens
    cells = cells.coalesce(1) if use_single_task else cells
    targets_by_key = {
        key: _compute_class_targets(cells, key, targets[key], token_budget)
        for key in targets
    }
    for key, class_targets in targets_by_key.items():
        cells = cells.join(class_targets, key)
    cells = materialize(cells.withColumn("weight", lit(float(token_share))))

    exceeds_tolerance = (
        F.abs(_sampling_probability() - col("before"))
        > tolerance * _sampling_probability()
    )
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_CONVERGENCE_CHECK):
        num_sweeps = min(_SWEEPS_PER_CONVERGENCE_CHECK, max_sweeps - completed_sweeps)
        keys = list(targets)
        for _ in range(1 if use_single_task else num_sweeps):
            updated_cells = (
                _run_sweeps_in_single_task(cells, keys, num_sweeps)
                if use_single_task
                else _run_sweep(cells, keys)
            )
            cells, previous_cells = materialize(updated_cells), cells
            release(previous_cells)
        if cells.filter(exceeds_tolerance).isEmpty():
            break
    return cells


def _compute_class_targets(
    cells: DataFrame, key: str, target: MixtureTarget, token_budget: float
) -> DataFrame:
    """Compute the target token count for each class of one column."""
    if isinstance(target, TemperatureTarget):
        class_weight = F.pow(F.sum("tokens"), target.exponent)
    else:
        class_keys = array(*(_null_safe_join_key(lit(name)) for name in target))
        weight_map = map_from_arrays(
            class_keys, lit([float(weight) for weight in target.values()])
        )
        class_weight = zeroifnull(try_element_at(weight_map, col(key)))
    weights_df = cells.groupBy(key).agg(class_weight.alias("wish"))
    total_weight = weights_df.agg(F.sum("wish")).first()[0] or 1.0
    return weights_df.select(
        key, (col("wish") * (token_budget / total_weight)).alias(f"target_{key}")
    )


def _run_sweep(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    cells = cells.withColumn("before", _sampling_probability())
    for key in keys:
        class_totals = cells.groupBy(key).agg(_expected_tokens().alias("expected"))
        rescaled_cells = cells.join(class_totals, key).withColumn(
            "weight", _rescale_weight(key, col("expected"))
        )
        cells = rescaled_cells.drop("expected")
    return cells


def _run_sweeps_in_single_task(
    cells: DataFrame, keys: Sequence[str], num_sweeps: int
) -> DataFrame:
    """Repeat the ``_run_sweep`` update without a shuffle, for cells that fit in one partition."""
    snapshot_column = {"before": _sampling_probability()}
    weight_exprs = [
        _rescale_weight(key, _expected_tokens().over(Window.partitionBy(key)))
        for key in keys
    ]
    cells = cells.coalesce(1)
    for step, weight_expr in [*enumerate(weight_exprs)] * num_sweeps:
        cells = cells.withColumns(
            {"weight": weight_expr} | ({} if step else snapshot_column)
        )
    return cells


def _expected_tokens() -> Column:
    return F.sum(col("tokens") * _sampling_probability())


def _rescale_weight(key: str, expected_tokens: Column) -> Column:
    """Scale a cell's weight by the ratio of its class's target to ``expected_tokens``."""
    target_tokens = col(f"target_{key}")
    return col("weight") * coalesce(
        try_divide(target_tokens, expected_tokens), signum(target_tokens)
    )


def _null_safe_join_key(value: Column) -> Column:
    """Build a non-null join key that is distinct for null and for every string value."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _sampling_probability() -> Column:
    return least(col("weight"), lit(1.0))
