"""Deterministic row sampling that is stable across runs, partition layouts and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.storage.scratch import materialize

NUM_FOLDS = 5


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate for the holdout set: the fifth of all ids excluded from training and used for evaluation."""
    return F.crc32(F.col(id_column).cast("string")) % NUM_FOLDS == 0


def deterministic_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` distinct (id, label) pairs with a matching document.

    Null labels are dropped. Only the sampled labels are broadcast, so no text is shuffled.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    non_null_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    ).dropna()
    matched_labels = materialize(
        non_null_labels.join(texts.select("id"), "id", "left_semi").distinct()
    )
    # Pre-filter so that the task applying the limit receives only about twice the required number of labels.
    candidates = matched_labels.filter(
        deterministic_uniform("id") * matched_labels.count() < 2 * max_examples
    )
    sampled_labels = candidates.orderBy(
        deterministic_uniform("id"), "id", "label"
    ).limit(max_examples)
    return texts.join(F.broadcast(sampled_labels), "id").select("text", "label")
