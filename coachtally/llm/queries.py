"""Queries that run each operator on a full table with the standard corpus settings.

The results are digests and counts, small enough to store with a corpus and compare across runs.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.llm import bpe, forest, language, mixing, repeats, simhash, toxicity
from coachtally.llm.chat import ChatTemplate, masked_text
from coachtally.llm.embedding_dedup import near_duplicate_vectors
from coachtally.llm.expressions import word_count
from coachtally.llm.neighbour_graph import NNDescent
from coachtally.llm.training import is_held_out
from coachtally.operators.skew import num_shuffle_partitions
from coachtally.sources.storage import materialize
from coachtally.sources.tables import Source, read_table, read_tables

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REPEAT_BYTES = 200
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
QUERY_EVERY, NEIGHBOURS = 20, 20
DUPLICATE_COSINE = 0.98
TOXIC_SCORE = 0.7


def token_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    documents = read_table(spark, source, "documents")
    encoded = bpe.round_trip(
        documents, bpe.Tokenizer(bpe.read_ranks()), keep=["doc_id"]
    )
    return with_token_digests(encoded)


def with_token_digests(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the id, token count and digests from `bpe.round_trip` output, plus `extra_columns`."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def simhash_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = read_table(spark, source, "documents")
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeat_removal_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    num_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return repeats.remove_repeats(documents, MIN_REPEAT_BYTES).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_table(spark, source, "documents")
    word_counts = documents.select(
        "doc_id", "source", word_count("text").alias("words")
    )
    plan = mixing.plan_mix(
        materialize(word_counts, "sizes"),
        SOURCE_WEIGHTS,
        MIX_SHARE,
        MAX_EPOCHS,
        size=F.col("words"),
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def nearest_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return forest.nearest_neighbours(query_vectors, vectors, NEIGHBOURS)


def embedding_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep per group."""
    vectors = read_table(spark, source, "embeddings")
    return near_duplicate_vectors(vectors, NNDescent(DUPLICATE_COSINE))


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language and span count, training without the held-out third."""
    documents = read_table(spark, source, "documents")
    model = language.fit_languages(documents.filter(~is_held_out()))
    predictions = language.identify_languages(documents, model, keep=["doc_id"])
    num_spans = F.size("lang_spans").alias("n_lang_spans")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", num_spans
    )


def toxicity_model(spark: SparkSession, source: Source) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on the labelled documents, excluding the held-out third."""
    documents, labels = read_tables(spark, source, "documents", "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    documents = read_table(spark, source, "documents")
    scored = toxicity.score_toxicity(
        documents, toxicity_model(spark, source), keep=["doc_id"]
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts into per-conversation counts and digests of the turns and loss text.

    Most conversations have a single part and are hashed without a shuffle. Spark SQL has no
    incremental hash, so multipart conversations are streamed through Python in order, without
    ever being collected into one row.
    """
    parsed = parts.select(
        "conv_id",
        "part",
        "is_whole",
        template.parse(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans"), template).alias("loss"),
        F.length("formatted").alias("chars"),
    )

    def hash_if_single_part(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    part_stats = parsed.select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").cast("bigint").alias("n_turns"),
        hash_if_single_part(F.concat_ws("", lines)).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        hash_if_single_part(F.col("loss")).alias("loss_sha256"),
        F.col("chars").cast("bigint").alias("formatted_chars"),
    )
    part_stats = materialize(part_stats, "conversation-parts")
    single_part = part_stats.filter("is_whole").drop("part", "is_whole")
    multipart = part_stats.filter(~F.col("is_whole"))
    if multipart.isEmpty():
        return single_part
    return single_part.union(
        multipart.repartition(num_shuffle_partitions(multipart), "conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
        .select(single_part.columns)
        .mapInArrow(_stream_conversation_digests, single_part.schema)
    )


def _stream_conversation_digests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted parts into one row per conversation. Input digest columns hold raw text."""
    parts = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for conv_id, conversation in groupby(
        parts, lambda part: part["conv_id"][0].as_py()
    ):
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        hashers = {"turns_sha256": sha256(), "loss_sha256": sha256()}
        for part in conversation:
            (record,) = part.to_pylist()
            for name in counts:
                counts[name] += record[name] or 0
            for name, hasher in hashers.items():
                hasher.update(record[name].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | counts | digests], part.schema
        )
