"""Impute the year-10 count for rows whose source file lacked that column."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p, when

from gradatlas.columns import COUNT_COLUMNS, DEGREE_LEVELS, SERIES_KEY_COLUMNS
from gradatlas.functions.conditions import all_not_null
from gradatlas.functions.counts import plain_count
from gradatlas.operators.joins import skew_join
from gradatlas.operators.timeline import PeriodIndex
from gradatlas.plans.history import is_total_row
from gradatlas.runtime.scratch import materialize
from gradatlas.sources.tables import read_table

HELD_OUT_RELEASES = 4

_YEARS = ["y1", "y5", "y10"]
_MAX_COUNT = 999_999_999


def build_count_examples(history: DataFrame) -> DataFrame:
    """Return the distinct total rows with valid numeric counts, each assigned a ``role``.

    Rows without a year-10 count get the ``fill`` role. The most recently added institutions are held
    out entirely as ``test`` to avoid leakage: an institution's rows barely differ between releases.
    """
    valid_rows = (
        history.filter(is_total_row() & all_not_null(SERIES_KEY_COLUMNS))
        .withColumns(
            {year: plain_count(raw_col) for year, raw_col in zip(_YEARS, COUNT_COLUMNS)}
        )
        .filter(
            all_not_null(["y1", "y5"])
            & (col("y10").isNotNull() | col(COUNT_COLUMNS[2]).isNull())
        )
    )
    rows = materialize(
        valid_rows.select("vintage", *SERIES_KEY_COLUMNS, *_YEARS).distinct()
    )
    recent_releases = PeriodIndex(rows, "vintage").values[-HELD_OUT_RELEASES:]
    holdout_flags = rows.groupBy("institution").agg(
        F.min("vintage").isin(recent_releases).alias("is_recent")
    )
    role = (
        when(col("y10").isNull(), "fill")
        .when(col("is_recent"), "test")
        .otherwise("train")
    )
    return skew_join(rows, holdout_flags, ["institution"]).select(
        *rows.columns, role.alias("role")
    )


def predict_y10_counts(examples: DataFrame) -> DataFrame:
    """Add ``predicted_y10``, estimated from the degree level and the year-1 and year-5 counts.

    The regression is fitted in log space because cohorts shrink at a rate that depends on degree
    level, and counts span several orders of magnitude.
    """
    is_train = col("role") == "train"
    examples = materialize(examples)
    if examples.filter(is_train).isEmpty():
        return examples.withColumn("predicted_y10", lit(0.0))

    features = {
        "log_y1": log1p("y1"),
        "log_y5": log1p("y5"),
        **{f"is_level_{code}": col("degree_level") == code for code in DEGREE_LEVELS},
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(
        examples.withColumns({**features, "label": log1p("y10")})
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        assembled.filter(is_train)
    )

    log_prediction = least(
        greatest("prediction", lit(0.0)), lit(math.log1p(_MAX_COUNT))
    )
    prediction = expm1(log_prediction).alias("predicted_y10")
    return model.transform(assembled).select(*examples.columns, prediction)


def run_missing_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a model to impute missing year-10 counts."""
    return predict_y10_counts(
        build_count_examples(read_table(spark, data_dir, "release_rows"))
    )
