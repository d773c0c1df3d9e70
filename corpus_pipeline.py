"""Five-stage pipeline that converts raw documents into token records for training.

Each stage takes a SparkSession, the output of the previous stage, and the corpus table directory. All stages but the
last preserve the ``documents`` columns and pass through any extra columns, regardless of their names. Every stage
processes texts of any length without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from logmill.llm.decontamination import drop_contaminated
from logmill.llm.jaccard import JaccardJoin
from logmill.llm.jobs import balance_domains, read_table, store_tokens
from logmill.llm.language import filter_by_language, train_language_model
from logmill.llm.sampling import is_held_out
from logmill.session import build_session
from logmill.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently classified as a corpus language.

    Null and empty texts are dropped. Documents with a null ``lang`` are excluded from training but still classified.
    If there is no training data, the result is empty. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Only one row is kept per id, and rows with a null id are dropped.
    """
    return JaccardJoin(docs).one_of_each_class()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text.

    Matching uses only the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    If the benchmark contains no words, nothing is dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to match the target weights. Nothing is upsampled, so ids stay unique.

    Sampling is based on text features, even when ``lang`` is null; null and empty texts are treated as average.
    Rows that share an id, including a null id, are kept or dropped together. If every ``lang`` is null, all are kept.
    """
    return balance_domains(docs, "lang", max_rate=1.0).draw(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token records and return each record's offset, length and checksum.

    Every row produces a record; a null or empty text yields only the end token id. Null ids sort first, and rows
    with the same id are ordered by text.
    """
    return store_tokens(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("token_records", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results, and write the records to ``output``."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token records")
    args = parser.parse_args()
    records = run_pipeline(build_session("corpus pipeline"), args.corpus, args.output)
    records.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
