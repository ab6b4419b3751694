"""Link unmatched crosswalk entries to schools with a model trained on high-confidence matches.

Both registries are reduced to *profiles*: distinct combinations of normalised name and address.
Each entry is matched to the best school across three blocking keys: postal code, city and state,
and name and state. In an oversized block, it is first compared with schools that share a rare
sub-blocking key. Unless one of those beats the score upper bound for the remaining schools, the
whole block is then scanned in batches, keeping only the best match per batch. This avoids creating
a row for every pair in a large town or chain. Keys and pairs reference profiles by ID; the text
fields are joined in once, for comparison.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gradatlas.functions.text import (
    empty_to_null,
    edit_similarity,
    fold,
    jaccard_similarity,
    typo_variants,
    words,
)
from gradatlas.operators.joins import skew_join
from gradatlas.plans.lookups import is_accepted, filter_named_locations
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.session import run_concurrently
from gradatlas.runtime.sizing import repartition_for_parallelism
from gradatlas.sources.tables import read_tables

# Crosswalk ``source`` value for the highest-confidence matches, which are used for training.
SUREST_SOURCE = "1"

# Blocks with more school profiles than this are split into sub-blocks.
CROWD = 32

_SCHOOLS_PER_PACK = 1024
_ROUNDING_SLACK = 1e-9
_NAME_FEATURES = ("name_edits", "same_words", "words_begun", "first_word")
_PAIR = ["entry_id", "school_id"]


def get_known_matches(crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each opeid with its ``role`` and ``known_unitid`` (null unless a listed school)."""
    accepted_unitid = F.min(when(is_accepted(), col("ipedsmatch")))
    trusted_unitid = F.min(when(col("source") == SUREST_SOURCE, col("ipedsmatch")))
    matches = (
        crosswalk.filter(col("opeid").isNotNull())
        .groupBy("opeid")
        .agg(
            accepted_unitid.alias("unitid"),
            (trusted_unitid == accepted_unitid).alias("is_sure"),
        )
    )
    school_ids = filter_named_locations(locations).select(
        "unitid", col("unitid").alias("known_unitid")
    )
    role = (
        when(col("known_unitid").isNull(), "apply")
        .when(col("is_sure"), "train")
        .otherwise("test")
    )
    return skew_join(matches, school_ids.distinct(), ["unitid"], "left").select(
        "opeid", role.alias("role"), "known_unitid"
    )


def build_entry_profiles(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct ``entry`` profiles for each opeid."""
    entries = crosswalk.filter(col("opeid").isNotNull())
    return entries.select("opeid", _build_profile("instname").alias("entry")).distinct()


def build_school_profiles(locations: DataFrame) -> DataFrame:
    """Deduplicate indistinguishable schools by ``school`` profile, keeping the smallest unitid."""
    profiles = filter_named_locations(locations).groupBy(
        _build_profile("name").alias("school")
    )
    return profiles.agg(F.min("unitid").alias("unitid"))


def generate_candidate_pairs(entries: DataFrame, schools: DataFrame) -> DataFrame:
    """Return the candidate schools for each ``entry``, without using a trained model.

    The candidates include the best match in the entry's blocks under uniform feature weights.
    """
    search = _CandidateSearch(entries, schools)
    return search.with_profiles(search.candidates()).select("entry", *schools.columns)


def predict_matches(crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``get_known_matches`` rows with the model's ``predicted_unitid`` and ``score``."""
    inputs = get_known_matches(crosswalk, locations), build_entry_profiles(crosswalk)
    known_matches, entries = run_concurrently(
        crosswalk.sparkSession, (partial(materialize, df) for df in inputs)
    )

    features = _similarity_features(col("entry"), col("school"))
    search = _CandidateSearch(entries, build_school_profiles(locations))
    initial_pairs = search.candidates()
    entries = materialize(skew_join(entries, search.entries, ["entry"]).drop("entry"))
    labelled = skew_join(entries, known_matches, ["opeid"])
    candidates = materialize(
        skew_join(labelled, initial_pairs, ["entry_id"]).drop(*_PAIR)
    )
    is_train = col("role") == "train"
    if candidates.filter(is_train).isEmpty():
        null_col = lit(None)
        return known_matches.withColumns(
            {
                "predicted_unitid": null_col.cast("string"),
                "score": null_col.cast("double"),
            }
        )

    assemble = VectorAssembler(inputCols=list(features), outputCol="features").transform
    label = (col("unitid") == col("known_unitid")).cast("double")
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-3
    )
    model = regression.fit(
        assemble(candidates.filter(is_train).withColumn("label", label))
    )

    extra_pairs = search.rivals(
        initial_pairs, dict(zip(features, map(float, model.coefficients.toArray())))
    )
    all_pairs = candidates.select("opeid", "unitid", *features)
    all_pairs = all_pairs.union(
        skew_join(entries, extra_pairs, ["entry_id"]).select(all_pairs.columns)
    )
    best_matches = (
        model.transform(assemble(all_pairs))
        .withColumn("score", vector_to_array("probability")[1])
        .groupBy("opeid")
        .agg(
            min_by("unitid", struct(-col("score"), "unitid")).alias("predicted_unitid"),
            F.max("score").alias("score"),
        )
    )
    return known_matches.join(best_matches, "opeid", "left")


class _CandidateSearch:
    """Generate candidate pairs and their similarity features by blocking two registries."""

    def __init__(self, entries: DataFrame, schools: DataFrame):
        spark = entries.sparkSession
        profiles = entries.select("entry").distinct()
        self.entries, self.schools = run_concurrently(
            spark,
            [partial(_with_row_id, *side) for side in zip((profiles, schools), _PAIR)],
        )
        exact_matches = self.entries.join(self.schools, col("entry") == col("school"))
        entry_keys = _explode_blocking_keys(self.entries, "entry")
        school_keys = _explode_blocking_keys(self.schools, "school")

        num_batches = ceil(col("count") / _SCHOOLS_PER_PACK).alias("packs")
        hot_keys = materialize(
            _find_frequent_keys(school_keys).select("key", num_batches)
        )
        # Only entries and schools in oversized blocks need sub-blocking keys.
        hot_sides = (
            skew_join(side, hot_keys, ["key"]) for side in (entry_keys, school_keys)
        )
        hot_entries, hot_schools = map(materialize, hot_sides)
        school_subkeys = materialize(
            _explode_sub_blocking_keys(
                repartition_for_parallelism(hot_schools), "school"
            ).select("key", "school_id")
        )
        hot_subkeys = materialize(_find_frequent_keys(school_subkeys).select("key"))

        def build_initial_pairs() -> DataFrame:
            # Fall back to word halves only when no school in the block has the exact word.
            entry_subkeys = _explode_sub_blocking_keys(
                repartition_for_parallelism(hot_entries), "entry"
            ).drop("entry")
            # Most words are frequent, so drop those first to shrink the anti-join against all keys.
            for keys in (hot_subkeys, school_subkeys.select("key").distinct()):
                entry_subkeys = skew_join(
                    entry_subkeys,
                    keys.toDF("word_key"),
                    ["word_key"],
                    "left_anti",
                    costly_rows=True,
                )
            block_pairs = _join_on_blocking_key(
                entry_keys, school_keys, unless=hot_keys
            )
            sub_block_pairs = _join_on_blocking_key(
                entry_subkeys, school_subkeys, unless=hot_subkeys
            )
            pairs = (
                exact_matches.select(_PAIR).union(block_pairs).union(sub_block_pairs)
            )
            return _compute_pair_features(
                self.with_profiles(materialize(pairs.distinct()))
            )

        def build_scan_inputs() -> tuple[DataFrame, DataFrame]:
            batches = hot_schools.groupBy(
                "key", pmod(xxhash64("school"), col("packs")).alias("pack")
            ).agg(
                collect_list(struct("unitid", "school", "school_id")).alias("schools")
            )
            return materialize(batches), materialize(
                _with_frequent_key_shares(hot_entries, hot_subkeys)
            )

        self._met, scan_inputs = run_concurrently(
            spark, [build_initial_pairs, build_scan_inputs]
        )
        self._packs, self._visits = scan_inputs

    def with_profiles(self, pairs: DataFrame) -> DataFrame:
        """Join ID pairs to their entry and school profiles."""
        with_schools = skew_join(pairs.select(_PAIR), self.schools, ["school_id"])
        # Each entry has few pairs. Co-locating them lets Spark pick the best before shuffling again.
        return with_schools.join(self.entries.hint("merge"), "entry_id")

    def candidates(self) -> DataFrame:
        """Return the pairs that share a rare key, plus the best matches under uniform weights."""
        uniform_weights = dict.fromkeys(
            _similarity_features(col("entry"), col("school")), 1.0
        )
        return self._met.unionByName(self.rivals(self._met, uniform_weights))

    def rivals(
        self, existing_pairs: DataFrame, weights: Mapping[str, float]
    ) -> DataFrame:
        """Return the extra pairs needed to include each entry's best in-block match by ``weights``.

        ``existing_pairs`` must contain all pairs that share a rare key.
        """

        def with_rank(candidate: Column) -> Column:
            score = _weighted_score(
                _similarity_features(col("entry"), candidate["school"]), weights
            )
            fields = (
                candidate[name].alias(name)
                for name in ("unitid", "school", "school_id")
            )
            return struct((-score).alias("rank"), *fields)

        def meets_threshold(score: Column) -> Column:
            return col("bar").isNull() | (score >= col("bar") - _ROUNDING_SLACK)

        score = _weighted_score({name: col(name) for name in weights}, weights)
        thresholds = existing_pairs.groupBy("entry_id").agg(F.max(score).alias("bar"))
        probes = materialize(
            self._visits.join(thresholds, "entry_id", "left")
            .filter(meets_threshold(_unseen_score_upper_bound(weights)))
            .withColumn("pack", explode(sequence(lit(0), col("packs") - 1)))
        )
        best_in_batch = inline(array(array_min(transform("schools", with_rank))))
        entry_batches = skew_join(
            repartition_for_parallelism(probes), self._packs, ["key", "pack"]
        )
        best_pairs = entry_batches.select("entry_id", "entry", "bar", best_in_batch)
        best_pairs = (
            best_pairs.filter(meets_threshold(-col("rank")))
            .drop("bar", "rank")
            .distinct()
        )
        return _compute_pair_features(
            best_pairs.join(existing_pairs.select(_PAIR), _PAIR, "left_anti")
        )


def _with_row_id(profiles: DataFrame, number: str) -> DataFrame:
    """Add a row ID column named by ``number``, materialized so task retries cannot change it."""
    return materialize(profiles.withColumn(number, monotonically_increasing_id()))


def _join_on_blocking_key(
    entries: DataFrame, schools: DataFrame, unless: DataFrame
) -> DataFrame:
    """Return entry and school ID pairs that share a ``key``, excluding the keys in ``unless``."""
    sides = entries.select("key", "entry_id"), schools.select("key", "school_id")
    filtered_sides = (
        skew_join(side, unless.select("key"), ["key"], "left_anti") for side in sides
    )
    return skew_join(*map(materialize, filtered_sides), ["key"]).select(_PAIR)


def _with_frequent_key_shares(entries: DataFrame, hot_subkeys: DataFrame) -> DataFrame:
    """Add the fraction of words frequent in the block (``common_words``) and a ``common_zip`` flag."""
    entry = col("entry")
    is_frequent = col("is_crowded").isNotNull().cast("double")
    values = concat(array(entry.zip), words(entry["name"]))
    exploded = entries.select("*", posexplode(values).alias("place", "value"))
    exploded = exploded.withColumn("part", _key(col("key"), col("value")))
    hot_flags = hot_subkeys.select(
        col("key").alias("part"), lit(True).alias("is_crowded")
    )
    return (
        skew_join(exploded, hot_flags, ["part"], "left")
        .groupBy(entries.columns)
        .agg(
            zeroifnull(avg(when(col("place") > 0, is_frequent))).alias("common_words"),
            F.max(when(col("place") == 0, is_frequent)).alias("common_zip"),
        )
    )


def _unseen_score_upper_bound(weights: Mapping[str, float]) -> Column:
    """Return a score upper bound for a block's schools that share no rare key with the entry."""
    clipped_weights = {name: max(weight, 0.0) for name, weight in weights.items()}
    bounds = dict.fromkeys(weights, lit(1.0))
    bounds |= {"same_words": col("common_words"), "same_zip": col("common_zip")}
    # The missing-name indicator and the name similarity features are mutually exclusive.
    missing_name_score = bounds.pop("nameless") * weights["nameless"]
    name_bounds = {name: bounds.pop(name) for name in _NAME_FEATURES}
    name_score = when(
        col("entry.name").isNotNull(), _weighted_score(name_bounds, clipped_weights)
    )
    return greatest(name_score, missing_name_score) + _weighted_score(
        bounds, clipped_weights
    )


def _weighted_score(
    features: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    return sum(value * weights[name] for name, value in features.items())


def _compute_pair_features(pairs: DataFrame) -> DataFrame:
    features = _similarity_features(col("entry"), col("school"))
    return materialize(pairs.withColumns(features).select(*_PAIR, "unitid", *features))


def _build_profile(name: str) -> Column:
    fields = {"name": name, "city": "city", "stfip": "stfip", "zip": "zip"}
    return struct(
        *(empty_to_null(fold(column)).alias(field) for field, column in fields.items())
    )


def _explode_blocking_keys(profiles: DataFrame, profile_col: str) -> DataFrame:
    """Explode each profile into one row per blocking ``key``."""
    profile = col(profile_col)
    keys = [
        _key(lit("zip"), profile.zip),
        *(
            _key(xxhash64(lit(field), profile.stfip), profile[field])
            for field in ("city", "name")
        ),
    ]
    return profiles.withColumn("key", explode(array_compact(array(*keys))))


def _explode_sub_blocking_keys(blocks: DataFrame, profile_col: str) -> DataFrame:
    """Explode each profile in a block into one row per sub-blocking ``key``.

    Keys come from the other profile fields, each word of the name, and word halves, which tolerate
    a typo and reference their source word in ``word_key``. Bigrams and the full name provide more
    selective keys when a single word is too frequent.
    """
    profile = col(profile_col)
    block_key = col("key")

    def build_subkeys(values: Column, word: Column) -> Column:
        word_key = _key(block_key, word).alias("word_key")
        return transform(
            values, lambda x: struct(_key(block_key, x).alias("key"), word_key)
        )

    tokens = words(profile["name"])
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = zip_with(tokens, next_tokens, lambda x, y: concat(x, lit(" "), y))
    exact_terms = concat(
        array(profile["name"], profile.zip, profile.city), tokens, bigrams
    )
    fuzzy_keys = flatten(
        transform(tokens, lambda word: build_subkeys(typo_variants(word), word))
    )
    keys = concat(
        build_subkeys(array_compact(exact_terms), lit(None).cast("string")), fuzzy_keys
    )
    return blocks.select(*blocks.drop("key").columns, inline(array_distinct(keys)))


def _key(namespace: Column, value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(namespace, value))


def _find_frequent_keys(school_keys: DataFrame) -> DataFrame:
    """Return each ``key`` shared by more than ``CROWD`` schools, with its ``count``."""
    return school_keys.groupBy("key").count().filter(col("count") > CROWD)


def _similarity_features(entry: Column, school: Column) -> dict[str, Column]:
    """Return similarity features in [0, 1] for two profiles, using 0 when a field is missing."""
    entry_name = entry["name"]
    school_name = school["name"]
    space = lit(" ")
    padded_name = concat(space, school_name)
    prefix_matches = F.filter(
        words(entry_name), lambda word: padded_name.contains(concat(space, word))
    )
    features = {
        "name_edits": edit_similarity(entry_name, school_name),
        "same_words": jaccard_similarity(words(entry_name), words(school_name)),
        "words_begun": try_divide(
            array_size(prefix_matches), array_size(words(entry_name))
        ),
        "first_word": edit_similarity(
            *(substring_index(n, " ", 1) for n in (entry_name, school_name))
        ),
        "nameless": entry_name.isNull() | school_name.isNull(),
        "city_edits": edit_similarity(entry.city, school.city),
        "same_state": entry.stfip == school.stfip,
        "same_zip": entry.zip == school.zip,
    }
    return {name: zeroifnull(value.cast("double")) for name, value in features.items()}


def run_crosswalk_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a school for each crosswalk entry, holding out lower-confidence matches for testing."""
    return predict_matches(
        *read_tables(spark, data_dir, "crosswalk", "school_locations")
    )
