"""Log template mining: extract the constant text of each log statement, with ``<*>`` in place of its variables.

Tokens containing digits are masked first, which reduces the lines to far fewer distinct masked messages
("shapes"). A token position is then also treated as a variable if enough shapes from the same logger match on
all other tokens. These shapes are found by grouping on a hash of the other tokens, avoiding pairwise comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import text
from logmill.operators.joins import lookup_join
from logmill.operators.numbering import renumber_lines
from logmill.operators.unions import labelled_union
from logmill.sources.home import AGGREGATED_LOGS, CONTAINER_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope
from logmill.storage.scratch import materialize

WILDCARD = "<*>"

# Matches a whole token containing a digit or a literal wildcard, which is otherwise indistinguishable from a variable.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])(?:[^ 0-9<]++|<(?!\*>))*+[0-9<][^ ]*+"


def mine_log_templates(
    spark: SparkSession,
    location: str,
    least_variants: int = 4,
    aggregated_logs: str | None = None,
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Mine templates from the container logs and aggregated logs, and assign a template to every line.

    For lines with a log header, only the message is templated, excluding the timestamp, level and logger. Other
    lines are templated in full. ``line_no`` is relative to the file, or to the TFile entry when ``entry_no`` is set.
    ``aggregated_logs`` overrides the location of the TFiles.
    """
    provenance_columns = ["path", "app_id", "block_start", "line_no"]
    container_lines = open_logs(spark, location, CONTAINER_LOGS).ordered_lines(scope)
    entries = open_logs(
        spark, aggregated_logs or location, AGGREGATED_LOGS
    ).ordered_lines(scope)
    # Use an outer explode so that empty entries keep a row until the entries are numbered.
    exploded_lines = F.posexplode_outer(text.split_lines(F.col("line"))).alias(
        "place", "line"
    )
    sources = {
        CONTAINER_LOGS.folder: container_lines.selectExpr(
            *provenance_columns, "int(NULL) AS place", "line"
        ),
        AGGREGATED_LOGS.folder: entries.select(*provenance_columns, exploded_lines),
    }
    lines = labelled_union("source", sources)

    line, has_header = F.col("line"), F.col("is_head")
    messages = lines.withColumn(
        "is_head", text.parse_header_time_ms(line).isNotNull()
    ).withColumns(
        {
            "level": F.when(has_header, text.parse_header_level(line)),
            "logger": F.when(has_header, text.parse_header_logger(line)),
            "message": F.when(has_header, text.parse_header_message(line)).otherwise(
                line
            ),
        }
    )
    numbered_df = renumber_lines(
        materialize(messages.drop("line", "is_head")), ["source", "path"]
    )
    numbering_exprs = (
        "if(place IS NULL, NULL, line_no) AS entry_no",
        "coalesce(place + 1, line_no) AS line_no",
    )
    numbered_messages = numbered_df.dropna(subset="message").selectExpr(
        "source", "path", "app_id", *numbering_exprs, "level", "logger", "message"
    )
    return assign_templates(numbered_messages, least_variants).drop("message")


def assign_templates(messages: DataFrame, least_variants: int = 4) -> DataFrame:
    """Add ``template_id``, ``template`` and ``variables`` to a DataFrame with ``logger`` and ``message`` columns.

    Substituting the variables for the wildcards reconstructs the message exactly. Templates merged in one pass can
    reveal more variable positions in the next, so passes repeat until no template changes.
    The input is scanned twice, so it should be materialized.
    """
    masked_message = F.regexp_replace("message", _VARIABLE_TOKEN_PATTERN, WILDCARD)
    # Use a 128-bit hash as the join key to avoid carrying a second copy of the message text.
    shape_id = F.unhex(F.md5(F.to_json(F.array("logger", masked_message)))).alias(
        "shape_id"
    )
    templates = materialize(
        messages.select(shape_id, "logger", masked_message.alias("template")).distinct()
    )
    while True:
        templates = materialize(
            _wildcard_varying_positions(templates, least_variants), replacing=templates
        )
        if templates.filter("widened").isEmpty():
            break

    variable_tokens = F.zip_with(
        _tokenize("message"),
        _tokenize("template"),
        lambda token, pattern: F.when(pattern == WILDCARD, token),
    )
    template_lookup = templates.select("shape_id", _template_id(), "template")
    joined_df = lookup_join(
        messages.select("*", shape_id), template_lookup, ["shape_id"]
    ).drop("shape_id")
    return joined_df.withColumn("variables", F.array_compact(variable_tokens))


def _wildcard_varying_positions(shapes: DataFrame, least_variants: int) -> DataFrame:
    token_hashes = F.transform(
        _tokenize("template"), lambda token, position: F.xxhash64(position, token)
    )
    combined_hash = F.aggregate(
        token_hashes, F.xxhash64("logger"), lambda acc, x: acc.bitwiseXOR(x)
    )
    templates = (
        shapes.select(_template_id(), "logger", "template")
        .distinct()
        .withColumn("all_words", combined_hash)
    )
    tokens = templates.select(
        "template_id",
        "all_words",
        F.posexplode(_tokenize("template")).alias("position", "word"),
    )
    other_tokens_hash = F.col("all_words").bitwiseXOR(F.xxhash64("position", "word"))
    token_contexts = tokens.withColumn(
        "context", F.xxhash64("position", other_tokens_hash)
    )

    # If one variant already has a wildcard at this position, a single other variant is enough.
    threshold = F.when(F.bool_or(F.col("word") == WILDCARD), 2).otherwise(
        least_variants
    )
    varying_df = (
        token_contexts.groupBy("context")
        .agg((F.count("*") >= threshold).alias("varies"))
        .filter("varies")
    )
    variable_positions = (
        lookup_join(
            token_contexts.filter(F.col("word") != WILDCARD),
            varying_df,
            ["context"],
            "left_semi",
        )
        .groupBy("template_id")
        .agg(F.collect_list("position").alias("positions"))
    )

    def mask_variable_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("positions", position), WILDCARD).otherwise(
            token
        )

    masked_tokens = F.transform(_tokenize("template"), mask_variable_token)
    has_literal_token = F.exists(
        masked_tokens, lambda token: (token != WILDCARD) & (token != "")
    )
    template = F.when(has_literal_token, F.array_join(masked_tokens, " ")).otherwise(
        F.col("template")
    )
    joined_df = lookup_join(
        shapes.select("*", _template_id()), variable_positions, ["template_id"], "left"
    )
    return joined_df.withColumns(
        {"template": template, "widened": template != F.col("template")}
    ).select("shape_id", "logger", "template", "widened")


def _tokenize(column: str) -> Column:
    return F.split(column, " ")


def _template_id() -> Column:
    return F.xxhash64(F.coalesce("logger", F.lit("")), "template").alias("template_id")
