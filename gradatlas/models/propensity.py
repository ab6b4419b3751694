"""Score each school's partnership propensity based on its similarity to current partners."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    pmod,
)

from gradatlas.functions.text import fold, words
from gradatlas.plans.expansion import read_mapped_series
from gradatlas.plans.lookups import deduplicate_school_locations, with_coordinates
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.session import run_concurrently
from gradatlas.sources.tables import read_table

NUM_FOLDS = 5
NUM_HASHED_FEATURES = 2**14
AREA_DEGREES = 4

# L2 penalty in units of rows, so coefficients of rare terms stay near zero at any dataset size.
PRIOR_STRENGTH = 3.0


def predict_partner_propensity(series: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each school's out-of-fold predicted probability of being a partner."""
    partners = series.select("unitid").distinct().withColumn("label", lit(1.0))
    schools = materialize(
        with_coordinates(deduplicate_school_locations(locations))
        .join(partners, "unitid", "left")
        .select(
            "unitid",
            pmod(F.hash("unitid"), lit(NUM_FOLDS)).alias("fold"),
            coalesce("label", lit(0.0)).alias("label"),
            _feature_terms().alias("terms"),
        )
    )
    fold_sizes = dict(schools.groupBy("fold").count().collect())
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    examples = hashing_tf.transform(schools)
    scored_folds = run_concurrently(
        series.sparkSession,
        (
            partial(
                _score_fold,
                examples,
                i,
                sum(fold_sizes.values()) - fold_sizes.get(i, 0),
            )
            for i in range(NUM_FOLDS)
        ),
    )
    return reduce(DataFrame.unionByName, scored_folds)


def _feature_terms() -> Column:
    """Build a school's feature terms: name tokens, state and latitude/longitude grid cell."""
    grid_cell = (floor(col(axis) / AREA_DEGREES) for axis in ("latitude", "longitude"))
    geo_terms = [
        concat_ws(" ", lit("state:"), "st"),
        concat_ws(" ", lit("area:"), *grid_cell),
    ]
    return concat(words(fold("name")), array(*geo_terms))


def _score_fold(examples: DataFrame, number: int, train_rows: int) -> DataFrame:
    held_out = examples.filter(col("fold") == number)
    score = lit(0.5)
    if train_rows:
        regression = LogisticRegression(
            regParam=PRIOR_STRENGTH / train_rows,
            standardization=False,
            family="binomial",
            maxIter=30,
            tol=1e-4,
        )
        held_out = regression.fit(examples.filter(col("fold") != number)).transform(
            held_out
        )
        score = vector_to_array("probability")[1]
    return held_out.select(
        "unitid", (col("label") == 1).alias("is_partner"), "fold", score.alias("score")
    )


def run_join_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score schools to identify prospective partners."""
    locations = read_table(spark, data_dir, "school_locations")
    return predict_partner_propensity(read_mapped_series(spark, data_dir), locations)
