"""Filter, deduplicate, mix and tokenize raw documents to build a training corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source table directory. Its output
is materialized as Parquet, so an executor failure recomputes at most the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.llm import bpe, mixing, queries, repeats, simhash, toxicity
from coachtally.session import build_session
from coachtally.sources.storage import materialize, write_table
from coachtally.sources.tables import read_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled source documents."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_SCORE
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest ID per cluster. Blank texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings from the documents and recompute `n_chars` if present."""
    deduped_docs = repeats.strip_repeats_from_documents(docs, queries.MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document keeps its ID and appears 0-2 times."""
    return mixing.mix(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MAX_EPOCHS
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as `token_ids`, with a token count and digests. Null text has no tokens."""
    encoded = bpe.round_trip(docs, bpe.Tokenizer(bpe.read_ranks()), keep=["doc_id"])
    return queries.with_token_digests(encoded, "token_ids")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed_to_weights),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to store the token ids")
    arguments = parser.parse_args()
    write_table(
        run(build_session("corpus pipeline"), arguments.source), arguments.output
    )
