"""Mine labelled texts for lexicons of words and stems (word prefixes) associated with label 1."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    log,
    row_number,
    when,
    zeroifnull,
)

from gradatlas.llm.texts import Words, distinct_pairs, iter_batch_slices
from gradatlas.llm.toxicity_voters import STEM_LENGTHS, Lexicon
from gradatlas.runtime.scratch import materialize, release

# Per tier, the minimum lift (ratio of a term's rates under the two labels) and the minimum
# log-likelihood ratio against independence. The label model estimates each tier's reliability.
_TIER_THRESHOLDS = {"sure": (60.0, 12.0), "likely": (12.0, 8.0)}

# A stem counts for a text only if it prefixes at least two words and this fraction of all words.
_MIN_STEM_FREQUENCY = 0.002

_MIN_HASH_SHINGLE_WIDTH = 8
_SLICE_BYTES = 4 << 20


def mine_lexicons(labelled_texts: DataFrame, max_terms: int) -> dict[str, Lexicon]:
    """Build two tiers of word and stem lexicons from the ``max_terms`` most discriminative terms.

    Texts are deduplicated by MinHash, since near duplicates would make every word of a repeated
    text appear discriminative.
    """
    is_first = (
        row_number().over(Window.partitionBy("family").orderBy("text", "label")) == 1
    )
    deduplicated_texts = materialize(
        labelled_texts.withColumn("family", _min_hash(col("text")))
        .select("text", "label", is_first.alias("first"))
        .filter("first")
    )
    n_texts, n_positive = deduplicated_texts.agg(
        count("*"), zeroifnull(F.sum("label"))
    ).first()
    terms = _select_discriminative_terms(
        deduplicated_texts, n_positive, n_texts - n_positive
    ).take(max_terms)
    release(deduplicated_texts)

    def get_tier_terms(tier: str, is_stem: bool) -> list[str]:
        min_lift, min_llr = _TIER_THRESHOLDS[tier]
        tier_terms = (
            term for term in terms if term.lift >= min_lift and term.evidence >= min_llr
        )
        return sorted(term.term for term in tier_terms if term.is_stem == is_stem)

    word_lexicons = {
        f"{tier}_words": Lexicon(words=get_tier_terms(tier, False))
        for tier in _TIER_THRESHOLDS
    }
    return word_lexicons | {
        f"{tier}_stems": Lexicon(stems=get_tier_terms(tier, True))
        for tier in _TIER_THRESHOLDS
    }


def _select_discriminative_terms(
    texts: DataFrame, n_positive: float, n_negative: float
) -> DataFrame:
    term_counts = (
        texts.mapInArrow(
            _count_terms, "term string, is_stem boolean, texts bigint, hits double"
        )
        .groupBy("term", "is_stem")
        .agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits"))
    )
    positive_freq = col("hits")
    negative_freq = col("texts") - col("hits")

    def compute_class_llr(observed: Column, class_total: float) -> Column:
        expected = col("texts") * ((class_total + 1) / (n_positive + n_negative + 2))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    min_lift, min_llr = min(_TIER_THRESHOLDS.values())
    return (
        term_counts.withColumn(
            "lift",
            positive_freq / (negative_freq + 0.5) * (n_negative / (n_positive + 1)),
        )
        .withColumn(
            "evidence",
            compute_class_llr(positive_freq, n_positive)
            + compute_class_llr(negative_freq, n_negative),
        )
        .filter((col("lift") >= min_lift) & (col("evidence") >= min_llr))
        .orderBy(desc("evidence"), "term", "is_stem")
    )


def _min_hash(text: Column) -> Column:
    @arrow_udf("bigint")
    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        for batch_slice in iter_batch_slices(texts):
            shingles, text_indices = Words.of(
                pc.ascii_lower(texts[batch_slice])
            ).shingles(_MIN_HASH_SHINGLE_WIDTH)
            np.minimum.at(min_hashes[batch_slice], text_indices, shingles)
        return pa.array(min_hashes)

    return compute_min_hashes(text)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and label sum per batch slice."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
            labels = batch["label"][batch_slice].to_numpy()
            words = Words.of(batch["text"][batch_slice]).plain()
            for stem_length in (None, *STEM_LENGTHS):
                terms, text_indices, term_indices = _find_term_occurrences(
                    words, stem_length
                )
                doc_freqs = np.bincount(term_indices, minlength=len(terms))
                term_counts = {
                    "term": terms,
                    "is_stem": np.full(len(terms), stem_length is not None),
                    "texts": doc_freqs,
                    "hits": np.bincount(
                        term_indices, labels[text_indices], len(terms)
                    ).astype(float),
                }
                has_min_length = pc.utf8_length(terms).to_numpy() >= (stem_length or 0)
                yield pa.record_batch(term_counts).filter(
                    has_min_length & (doc_freqs > 0)
                )


def _find_term_occurrences(
    words: Words, stem_length: int | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the word or stem vocabulary and the distinct (text, term) index pairs as two arrays.

    Benign words can match a stem by chance, so a stem counts only in texts where it recurs.
    """
    if stem_length is None:
        return words.vocabulary, *distinct_pairs(words.owners, words.codes)
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, stem_length
    ).dictionary_encode()
    stem_codes = stems.indices.to_numpy()[words.codes]
    pairs, counts = np.unique(words.owners << 32 | stem_codes, return_counts=True)
    pairs = pairs[
        counts >= np.maximum(2, _MIN_STEM_FREQUENCY * words.counts())[pairs >> 32]
    ]
    return stems.dictionary, pairs >> 32, pairs & 0xFFFFFFFF
