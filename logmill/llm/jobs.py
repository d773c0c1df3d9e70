"""Jobs that run each operator on a directory of corpus tables with production settings.

The directory contains Parquet tables named ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.decontamination import find_contamination
from logmill.llm.domains import train_domain_classifier
from logmill.llm.jaccard import JaccardJoin
from logmill.llm.language import train_language_model
from logmill.llm.mixing import Mixture, domain_tokens, fit_mixture
from logmill.llm.quality import score_quality, train_quality_rules
from logmill.llm.records import read_token_records, write_token_records
from logmill.llm.sampling import is_held_out
from logmill.llm.search import quantize, top_k
from logmill.llm.surrogates import replace_personal_data
from logmill.llm.warc import read_warc, write_warc
from logmill.storage.filesystem import escape_glob
from logmill.storage.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
SURROGATE_KEY_SETTING = "spark.surrogates.secret"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(escape_glob(f"{location}/{name}.parquet"))


def token_records(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store all documents as token ids and return the per-document summary from :func:`store_tokens`."""
    return store_tokens(read_table(spark, location, "documents"), output)


def store_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token records, read them back, and return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output`` defaults to a scratch path. The default tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output or new_scratch_path(spark, "tokens")
    write_token_records(
        docs,
        output_dir,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    records = read_token_records(spark, output_dir, packed=True)
    return records.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def domain_mixture(
    spark: SparkSession,
    location: str,
    domain_column: str = "lang",
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return each document's sampling ``rate``, number of sampled ``copies`` and most likely ``domain``.

    ``posteriors`` is ordered alphabetically by domain. The mixture targets the size of the corpus and samples each
    document at most four times; see :func:`balance_domains`.
    """
    mixture = balance_domains(
        read_table(spark, location, "documents"), domain_column, weights
    )
    domain_names = F.array(*map(F.lit, mixture.targets)).cast("array<string>")
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return mixture.copies().withColumn("domain", F.get(domain_names, top_domain_index))


def balance_domains(
    docs: DataFrame,
    domain_column: str,
    weights: Mapping[str, float] | None = None,
    max_rate: float = 4.0,
) -> Mixture:
    """Train a domain classifier on the labelled documents, then fit all documents' sampling rates to ``weights``.

    Each domain's weight defaults to the square root of its token count, which upsamples small domains.
    """
    classifier = train_domain_classifier(
        docs, docs.select("doc_id", domain_column), domain_column
    )
    memberships = materialize(classifier.posteriors(docs))
    weights = weights or {
        domain: tokens**0.5
        for domain, tokens in domain_tokens(memberships, classifier.domains).items()
    }
    return fit_mixture(memberships, classifier.domains, weights, max_rate=max_rate)


def warc_archives(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each page's record metadata."""
    output_dir = output or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, location, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(
    spark: SparkSession, location: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document with rules fitted on the training split; ``predicted`` is 1 for high quality."""
    docs = read_table(spark, location, "documents")
    scores = score_quality(
        docs,
        train_quality_rules(
            docs, read_table(spark, location, "labels").filter(~is_held_out())
        ),
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, using word 5-grams and Jaccard >= 0.8."""
    return JaccardJoin(read_table(spark, location, "documents")).classes()


def nearest_vectors(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Find the exact top ``k`` neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, location, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    docs = read_table(spark, location, "documents")
    prediction = train_language_model(docs.filter(~is_held_out())).identify(
        F.col("text")
    )
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def surrogate_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the surrogate spans.

    Set ``spark.surrogates.secret`` to a secret key. The hard-coded fallback key is only suitable for testing.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "trial key").encode()
    pseudonymized = replace_personal_data(read_table(spark, location, "documents"), key)
    return pseudonymized.select(
        "doc_id", "text", F.size("spans").alias("n_entities"), "spans"
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the list of matched benchmark items."""
    contamination = find_contamination(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
