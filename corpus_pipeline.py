"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Every stage accepts
an empty DataFrame, processes text of any length without truncation, and treats null text as
empty.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gradatlas.llm import queries
from gradatlas.llm.exact_dedup import drop_exact_duplicates
from gradatlas.llm.jaccard_join import drop_near_duplicates
from gradatlas.llm.mixing import sample_mixture, with_tokens_and_topic
from gradatlas.llm.packing import pack
from gradatlas.llm.rows import unpack_row, pack_row
from gradatlas.llm.toxicity import drop_toxic
from gradatlas.runtime.scratch import materialize_result, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the documents and labels in ``sf_dir``."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture. A null source or language is its own stratum."""
    input_df = pack_row(
        docs, **{name: col(name) for name in ("doc_id", "text", "source", "lang")}
    )
    mixture_df = sample_mixture(
        with_tokens_and_topic(input_df).drop("text"),
        queries.MIXTURE_TARGETS,
        queries.TOKEN_SHARE,
    )
    return unpack_row(mixture_df.filter("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids and assign each chunk to a training sequence."""
    packed_df = pack(queries.build_token_pieces(docs), queries.SEQUENCE_LENGTH)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
