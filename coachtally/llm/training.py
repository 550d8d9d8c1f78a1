"""Holdout splitting and training set sampling for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachtally.llm.expressions import uniform, valid_text
from coachtally.operators.joins import lookup_join
from coachtally.sources.storage import materialize_with_metrics


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the third held out from training. False for null ids."""
    return (F.crc32(F.col(id_column).cast("string")) % 3).eqNullSafe(1)


def sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    target_per_label: int,
    seed: int,
) -> DataFrame:
    """Return a deterministic sample of at most `max_examples` rows as `(doc_id, label, text)`.

    Sampling preserves the class proportions of `labels(doc_id, label)`, except that rare labels
    are sampled at a rate targeting `target_per_label` rows. If an id has several texts, the maximum
    is used. The sampled ids, bounded by `max_examples`, are broadcast to avoid shuffling the corpus.
    """
    label_counts, metrics = materialize_with_metrics(
        labels.groupBy("label").count(), "label-counts", rows=F.sum("count")
    )
    sampling_rate = F.greatest(
        F.lit(max_examples / (metrics["rows"] or 1)), target_per_label / F.col("count")
    )
    priority = uniform(seed, "doc_id") / sampling_rate
    sampled = (
        lookup_join(
            labels,
            label_counts,
            "label",
            row_id="doc_id",
            probe=label_counts,
            probe_rows="count",
        )
        # Without this filter, every task would send `max_examples` rows to the final limit task.
        .filter(priority < 1)
        .orderBy(priority, "doc_id", "label")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", valid_text("text").alias("text"))
    joined = texts.join(F.broadcast(sampled), "doc_id")
    return joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
