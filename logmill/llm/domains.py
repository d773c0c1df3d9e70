"""Naive Bayes domain classifier for text, trained and applied using only DataFrame operations.

Feature hashing maps words to a fixed number of buckets, so the model size is bounded regardless of the corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.sampling import sample_labelled_texts
from logmill.storage.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_DOMAINS = 64
NUM_HASH_BUCKETS = 1 << 15
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Trained model. ``weights`` has one row per hash bucket, with its log-likelihood in each of the ``domains``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def posteriors(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each ``doc_id`` with its word count, ``n_tokens``, and its ``posteriors`` in ``domains`` order.

        Words are far from independent, so the summed log-likelihood is divided by the square root of the word count.
        This keeps a mixed text's probability spread over several domains. A null or empty text has no tokens and
        gets the priors. Rows that share an id, including a null id, are scored together as one document.
        """
        words = docs.select(
            F.col(id_column).alias("doc_id"),
            F.explode_outer(_tokenize(text_column)).alias("word"),
        )
        weighted = words.join(
            F.broadcast(self.weights), _hash_bucket("word") == F.col("bucket"), "left"
        )
        domain_indices = range(len(self.domains))
        log_likelihoods = weighted.groupBy("doc_id").agg(
            F.count_if(F.col("word") != "").alias("n_tokens"),
            *(
                F.coalesce(F.sum(f"in_{index}"), F.lit(0.0)).alias(f"in_{index}")
                for index in domain_indices
            ),
        )
        temperature = F.sqrt(F.greatest("n_tokens", F.lit(1)))
        logits = F.array(
            *(
                F.col(f"in_{index}") / temperature + self.log_priors[index]
                for index in domain_indices
            )
        )
        return (
            log_likelihoods.select(
                "doc_id", "n_tokens", logits.cast("array<double>").alias("logits")
            )
            .withColumn(
                "odds",
                F.expr("transform(logits, logit -> exp(logit - array_max(logits)))"),
            )
            .withColumn(
                "total", F.expr("aggregate(odds, 0D, (total, each) -> total + each)")
            )
            .selectExpr(
                "doc_id",
                "n_tokens",
                "transform(odds, each -> each / total) AS posteriors",
            )
        )


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domain_column: str,
    *,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DomainClassifier:
    """Train on the full text of at most ``max_examples`` documents that have a domain in ``labels``.

    Null labels are ignored. If no labels remain, the model has no domains and all posteriors are empty.
    """
    labels = labels.select(F.col(id_column), F.col(domain_column).cast("string"))
    examples = sample_labelled_texts(
        docs, labels, domain_column, max_examples, id_column, text_column
    )
    words = examples.select(
        "label", F.posexplode_outer(_tokenize("text")).alias("place", "word")
    )
    counts = words.groupBy("label", _hash_bucket("word").alias("bucket")).agg(
        F.count_if(F.col("word") != "").alias("words"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("texts"),
    )
    counts = materialize(counts)
    totals = sorted(
        counts.groupBy("label")
        .agg(F.sum("words"), F.sum("texts"))
        .take(MAX_DOMAINS + 1)
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"{domain_column} names more than {MAX_DOMAINS} domains")

    def log_likelihood(domain: str, num_words: int) -> Column:
        bucket_frequency = F.sum(
            F.when(F.col("label") == domain, F.col("words")).otherwise(0)
        )
        return F.log(
            (bucket_frequency + _SMOOTHING)
            / (num_words + _SMOOTHING * NUM_HASH_BUCKETS)
        )

    columns = (
        log_likelihood(domain, num_words).alias(f"in_{index}")
        for index, (domain, num_words, _) in enumerate(totals)
    )
    weights = counts.groupBy("bucket").agg(F.sum("words").alias("seen"), *columns)
    total_docs = sum(num_docs for _, _, num_docs in totals)
    log_priors = tuple(math.log(num_docs / total_docs) for _, _, num_docs in totals)
    return DomainClassifier(
        tuple(domain for domain, _, _ in totals), log_priors, weights
    )


def _tokenize(column: str) -> Column:
    return F.split(F.col(column).cast("string"), r"\s")


def _hash_bucket(column: str) -> Column:
    return F.when(
        F.col(column) != "", F.pmod(F.xxhash64(column), F.lit(NUM_HASH_BUCKETS))
    )
