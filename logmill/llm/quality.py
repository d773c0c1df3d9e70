"""An interpretable quality classifier built from a few weighted rules over simple text statistics.

Statistics and rules are column expressions, so scoring a corpus is one scan in the JVM, without a shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.rules import RuleEnsemble, fit_rule_ensemble
from logmill.llm.sampling import sample_labelled_texts

MAX_EXAMPLES = 20_000


def text_statistics(texts: DataFrame, key_column: str) -> DataFrame:
    """Return ``key_column`` and statistics of each row's full ``text``. All are 0 for null or empty text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = texts.select(
        key_column,
        text.alias("text"),
        F.length(text).alias("characters"),
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
    )
    n_chars = F.col("characters")
    n_words = F.size("words")
    n_lines = F.size("lines")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    n_distinct_words = F.size(F.array_distinct("words"))
    statistics = {
        "log_words": F.log1p(n_words),
        "characters_per_word": safe_divide(n_chars, n_words),
        "log_words_per_line": F.log1p(safe_divide(n_words, n_lines)),
        "distinct_word_share": safe_divide(n_distinct_words, n_words),
        # Unlike distinct_word_share, this is largely independent of text length.
        "word_variety": safe_divide(F.log1p(n_distinct_words), F.log1p(n_words)),
        "repeated_line_share": safe_divide(
            n_lines - F.size(F.array_distinct("lines")), n_lines
        ),
        "capital_share": safe_divide(count_matches(r"\p{Lu}"), n_chars),
        "digit_share": safe_divide(count_matches(r"\d"), n_chars),
        "symbol_share": safe_divide(count_matches(r"[#$%&*+<=>@^_`{|}~\\]"), n_chars),
        "sentence_marks_per_word": safe_divide(count_matches(r"[.!?]"), n_words),
        "commas_per_word": safe_divide(
            F.octet_length("text") - F.octet_length(F.replace("text", F.lit(","))),
            n_words,
        ),
    }
    return tokenized.select(
        key_column, *(expr.alias(name) for name, expr in statistics.items())
    )


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 1e-3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_examples`` labelled documents; labels above 0 mean high quality.

    Null labels and labels with no matching document are ignored. If no examples remain, every text scores 0.5.
    """
    examples = sample_labelled_texts(
        docs, labels, label_column, max_examples, id_column, text_column
    )
    training_data = text_statistics(
        examples.withColumn(
            "label", (F.col("label").cast("double") > 0).cast("double")
        ),
        "label",
    )
    # The limit enforces max_examples even with duplicate ids, and sorting makes the model independent of partitioning.
    rows = (
        training_data.orderBy(F.xxhash64(*training_data.columns))
        .limit(max_examples)
        .collect()
    )
    matrix = np.array(rows, float).reshape(len(rows), len(training_data.columns))
    return fit_rule_ensemble(
        matrix[:, 1:], training_data.columns[1:], matrix[:, 0], penalty=penalty
    )


def score_quality(
    docs: DataFrame,
    rules: RuleEnsemble,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that the document is high quality.

    Texts are never truncated, and null text is scored as empty. Duplicate rows and rows with null ids are
    preserved, other columns are ignored, and empty input yields no rows.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    return text_statistics(texts, "doc_id").select(
        "doc_id", rules.probability().alias("score")
    )
