"""Pseudonymize personal data with synthetic values of the same kind and format, using only DataFrame operations.

Unlike masking tags, surrogates keep the text natural. The mapping is one-to-one across the corpus: an entity gets the
same surrogate regardless of formatting, and no surrogate collides with another surrogate or a real entity. Only texts
with a pattern match are shuffled, and entities are deduplicated before surrogates are assigned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.entities import (
    PLAIN_WORD_PATTERN,
    WORD_CHARS,
    EntityPattern,
    dispatch_by_kind,
    build_entity_patterns,
)
from logmill.llm.keyed import hmac_sha256
from logmill.llm.names import FEMALE_NAMES, MALE_NAMES
from logmill.operators.joins import lookup_join
from logmill.operators.unions import union_all
from logmill.storage.scratch import materialize

MAX_ATTEMPTS = 64

_NAME_KINDS = ("family_name", "female_name", "male_name")
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string>>"
# Texts are split by inserting _CUT as a delimiter. Any _ESCAPE characters already in the text are escaped first.
_ESCAPE = "\ufdd0"
_CUT = "\ufdd0\ufdd1"
_OWN_ESCAPE = "\ufdd0\ufdd2"


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    *,
    female_names: Sequence[str] = FEMALE_NAMES,
    male_names: Sequence[str] = MALE_NAMES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, its pseudonymized ``text``, and the surrogate ``spans`` with their ``kind``.

    Supported kinds are listed in :data:`logmill.llm.entities.ENTITY_KINDS`; card and account numbers must have valid
    checksums. A person is detected by a title, or by a listed given name followed by a family name. Standalone
    occurrences of either name in the same text are then also replaced. Spans are zero-based, end-exclusive code point
    offsets. The result is deterministic for a given key and corpus. The key is sent to the executors but does not
    appear in the query plans that Spark logs.

    Texts without personal data, including null and empty ones, are returned unchanged with no spans. Each input row
    produces one output row, even if its id is duplicated or null. Other columns are ignored, and empty input produces
    an empty result.
    """
    patterns = build_entity_patterns(female_names, male_names)
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )
    has_match = F.coalesce(F.regexp_like("text", _build_regex(patterns)), F.lit(False))
    pieces = materialize(_split_into_pieces(texts.filter(has_match), patterns))

    mentions = pieces.filter(F.col("value").isNotNull())
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    formatted = dispatch_by_kind(
        F.col("kind"), lambda kind: kind.dress(F.col("surrogate"), F.col("piece"))
    )
    replaced = (
        lookup_join(mentions, surrogates, ["kind", "value"])
        .withColumn("piece", formatted)
        .drop("surrogate")
    )
    rewritten = _reassemble_texts(
        replaced.unionByName(pieces.filter(F.col("value").isNull()))
    )
    return rewritten.unionByName(
        texts.filter(~has_match).withColumn("spans", F.array().cast(_SPANS_SCHEMA))
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that differs from every real value.

    Each attempt generates one candidate per pending entity. Candidates already in use are rejected, collisions are
    resolved in favour of the smallest ``(kind, value)``, and the remaining entities are retried. Few need a retry.
    """
    entities = pending = materialize(entities)
    seed = hmac_sha256(
        entities.sparkSession, key, F.concat_ws("\n", "kind", "attempt", "value")
    )
    generated = dispatch_by_kind(
        F.col("kind"),
        lambda kind: kind.invent(F.col("value"), F.col("seed"), F.col("attempt")),
    )
    reserved = [entities.select(F.col("value").alias("surrogate"))]
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn("attempt", F.lit(attempt)).withColumn("seed", seed)
        candidates = materialize(
            seeded.select("kind", "value", generated.alias("surrogate"))
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(F.struct("kind", "value")).alias("owner")
        )
        accepted = deduplicated.join(
            union_all(reserved), "surrogate", "left_anti"
        ).select("owner.*", "surrogate")
        result = materialize(
            pending.join(accepted, ["kind", "value"], "left"), replacing=candidates
        )
        assigned.append(result.filter(F.col("surrogate").isNotNull()))
        reserved.append(assigned[-1].select("surrogate"))
        pending = result.filter(F.col("surrogate").isNull()).drop("surrogate")
        if pending.isEmpty():
            return union_all(assigned)
    raise RuntimeError(
        f"No free surrogate was found for some entities of kind {pending.first().kind}"
    )


def _build_regex(
    patterns: Sequence[EntityPattern], *extra_alternatives: Column
) -> Column:
    """Build a whole-word regex matching any pattern or extra alternative, with a capture group per pattern part."""
    alternatives = "|".join(
        "".join(f"({regex})" for _, regex in pattern) for pattern in patterns
    )
    return F.concat(
        F.lit(f"(?<![{WORD_CHARS}])(?!{PLAIN_WORD_PATTERN})(?:{alternatives}"),
        *extra_alternatives,
        F.lit(f")(?![{WORD_CHARS}])"),
    )


def _split_with_groups(text: Column, regex: Column, num_groups: int) -> Column:
    """Split text on a regex, keeping each match's capture groups between the unmatched pieces, like ``re.split``."""
    replacement = _CUT.join(
        ["", *(f"${group}" for group in range(1, num_groups + 1)), ""]
    )
    return F.split(F.regexp_replace(text, regex, F.lit(replacement)), _CUT)


def _split_into_pieces(
    texts: DataFrame, patterns: Sequence[EntityPattern]
) -> DataFrame:
    """Explode texts into pieces keyed by ``row`` and ``place``. Entity mentions also have a ``kind`` and ``value``."""
    kinds = [None, *(kind for pattern in patterns for kind, _ in pattern)]
    escaped = texts.withColumn(
        "text", F.replace("text", F.lit(_ESCAPE), F.lit(_OWN_ESCAPE))
    )
    first_pass = escaped.withColumn(
        "parts",
        _split_with_groups(F.col("text"), _build_regex(patterns), len(kinds) - 1),
    )

    def build_name_alternative(kind: str) -> Column:
        group_indices = [
            index for index, group_kind in enumerate(kinds) if group_kind == kind
        ]
        names = F.filter(
            "parts",
            lambda part, index: (part != "") & (index % len(kinds)).isin(group_indices),
        )
        return F.concat(
            F.lit("|("),
            F.array_join(F.array_union(F.array(F.lit("(?!)")), names), "|"),
            F.lit(")"),
        )

    # The second pass also matches standalone occurrences of the names found in the first pass.
    regex = _build_regex(patterns, *map(build_name_alternative, _NAME_KINDS))
    all_kinds = [*kinds, *_NAME_KINDS]
    with_row_ids = first_pass.withColumn("row", F.monotonically_increasing_id())
    parts = F.posexplode(_split_with_groups(F.col("text"), regex, len(all_kinds) - 1))
    pieces = with_row_ids.select("row", "doc_id", parts.alias("place", "piece")).filter(
        F.col("piece") != ""
    )
    kind = F.get(F.array(*map(F.lit, all_kinds)), F.col("place") % len(all_kinds))
    pieces = pieces.withColumns(
        {"kind": kind, "piece": F.replace("piece", F.lit(_OWN_ESCAPE), F.lit(_ESCAPE))}
    )
    return pieces.withColumn(
        "value",
        dispatch_by_kind(F.col("kind"), lambda kind: kind.identity(F.col("piece"))),
    )


def _reassemble_texts(pieces: DataFrame) -> DataFrame:
    end = F.sum(F.length("piece")).over(Window.partitionBy("row").orderBy("place"))
    span = F.struct((F.col("end") - F.length("piece")).alias("start"), "end", "kind")
    texts = (
        pieces.withColumn("end", end)
        .groupBy("row", "doc_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "piece")))["piece"], ""
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("value").isNotNull(), span))
            ).alias("spans"),
        )
    )
    return texts.drop("row")
