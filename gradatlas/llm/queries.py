"""Queries that run each operator on a directory of tables with production parameters.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from gradatlas.llm.exact_dedup import exact_duplicates
from gradatlas.llm.html_text import with_visible_text
from gradatlas.llm.jaccard_join import near_duplicate_groups
from gradatlas.llm.licenses import scan_licenses
from gradatlas.llm.mixing import (
    TemperatureTarget,
    sample_mixture,
    with_tokens_and_topic,
)
from gradatlas.llm.neighbours import nearest_neighbours
from gradatlas.llm.packing import tokenize_and_split, pack
from gradatlas.llm.quality import fit_quality
from gradatlas.llm.sharding import assign_shards
from gradatlas.llm.toxicity import ToxicityModel, fit_toxicity
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.sizing import repartition_for_parallelism
from gradatlas.sources.tables import table_path

SEQUENCE_LENGTH = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# Sample half of the tokens. Upweight rare topics slightly, rare languages more, rare sources most.
MIXTURE_TARGETS = {
    "topic": TemperatureTarget(0.95),
    "lang": TemperatureTarget(0.7),
    "source": TemperatureTarget(0.5),
}
TOKEN_SHARE = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus, holding out the labels of one of five folds."""
    documents = repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents")
    )
    return fit_toxicity(
        documents, _read_training_labels(spark, data_dir, "toxic", _in_fold(0, of=5))
    )


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces for sequence packing.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(
        repartition_for_parallelism(documents), tokenizer_path, SEQUENCE_LENGTH, END_ID
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    score = train_toxicity_model(spark, data_dir).score(col("text"))
    documents = repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _score_documents(documents, score, _in_fold(0, of=5), threshold=0.5)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one of four folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_quality(
        documents, _read_training_labels(spark, data_dir, "quality", is_held_out)
    )
    return _score_documents(
        repartition_for_parallelism(documents),
        model.score(col("text")),
        is_held_out,
        threshold=0.7,
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, width=4, threshold=0.85)


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )


def run_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences, with a checksum of each piece."""
    pieces_df = build_token_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def run_shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row counts, with a checksum of each text."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=16
    ).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned_df = scan_licenses(
        repartition_for_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )
    return scanned_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % 100 == 0), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from every HTML page."""
    pages_df = repartition_for_parallelism(read_corpus_table(spark, data_dir, "pages"))
    return with_visible_text(pages_df).select("page_id", "url", "text")


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling probabilities for the target mixture and flag the sampled documents."""
    documents = repartition_for_parallelism(
        read_corpus_table(spark, data_dir, "documents")
    )
    metadata_df = with_tokens_and_topic(documents).select(
        "doc_id", *MIXTURE_TARGETS, "tokens"
    )
    return sample_mixture(materialize(metadata_df), MIXTURE_TARGETS, TOKEN_SHARE)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out).select("doc_id", col(label_col).alias("label"))


def _score_documents(
    documents: DataFrame, score: Column, is_held_out: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
