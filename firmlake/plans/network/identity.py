"""Entity resolution for individual partners.

Neither a masked document nor a name uniquely identifies a person. To avoid pairwise comparisons,
records are grouped by blocking keys and each block is reduced with an aggregation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.registry import (
    PERSON_PARTNER,
    PLACEHOLDER_DOCUMENT,
    is_head_office,
    is_partner_kind,
)
from firmlake.functions.text import null_unless_matches, normalize_name
from firmlake.operators.graph.components import connected_components
from firmlake.operators.grouping import union_by_name
from firmlake.operators.joins import shuffle_join, skew_join
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.workspace import materialize, materialize_with_metrics

_MENTION_KEY = ["cnpj_basico", "nome_socio", "cnpj_cpf_socio"]

# A known person's key is a valid document of this length followed by a name variant.
_DOCUMENT_LENGTH = 11

# If both names are shorter than this, a one-character difference is treated as a different name, not a typo.
_MIN_FUZZY_NAME_LENGTH = 8

# A name is rare if the expected number of people with it, estimated from token frequencies, is below this.
_RARE_NAME_THRESHOLD = 0.01

# Match keys for incomplete rows, ordered from strongest to weakest.
_MATCH_KEYS = {
    "name_in_company": "name || '|' || cnpj_basico",
    "document_in_company": "document || '|' || cnpj_basico",
    "name_in_municipality": "name || '|' || municipio",
    "document_in_municipality": "document || '|' || municipio",
    "distinctive_name": "IF(is_rare, name, NULL)",
}


def partner_identity_resolution(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Assign a ``person_id`` to each distinct (company, name, document) among the individual partners.

    Rows with the same document match if their names differ only in case, accents or punctuation.
    A one-character difference also requires a shared company or municipality, or a spelling rare enough to
    be a typo. A row missing its name or a valid document is linked to a known person if a match key
    identifies that person uniquely; a name alone is used only if it is rare. Different documents are never merged.
    ``matched_by`` records the match rule, and ``person_name`` is the person's most frequent normalised spelling.
    """
    mentions = materialize(_read_partner_mentions(spark, lake))
    add_name_frequency = _build_name_frequency_estimator(mentions)
    is_complete = F.expr("name IS NOT NULL AND document IS NOT NULL")
    complete_mentions = mentions.where(is_complete).withColumn(
        "node", F.concat("document", "name")
    )
    variant_matches = _match_name_variants(complete_mentions, add_name_frequency)
    resolved_incomplete = materialize(
        _resolve_incomplete_mentions(
            add_name_frequency(mentions.where(~is_complete)),
            _known(complete_mentions, variant_matches),
        )
    )
    canonical_names = materialize(
        _get_canonical_names(variant_matches, resolved_incomplete)
    )
    resolved_complete = _known(
        complete_mentions, skew_join(variant_matches, canonical_names, "person")
    )
    resolved = union_by_name(
        resolved_complete.selectExpr(
            *_MENTION_KEY,
            "person",
            "coalesce(person_name, name) AS person_name",
            "matched_by",
        ),
        skew_join(resolved_incomplete, canonical_names, "person", "left"),
    )
    return resolved.selectExpr(
        *_MENTION_KEY, "md5(person) AS person_id", "person_name", "matched_by"
    )


def _read_partner_mentions(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Read distinct mentions with the company's ``municipio``, setting an invalid ``name`` or ``document`` to null."""
    company_municipalities = (
        read_table(spark, lake, "estabelecimentos")
        .where(is_head_office() & (F.col("municipio") != ""))
        .groupBy("cnpj_basico")
        .agg(F.min("municipio").alias("municipio"))
    )
    document = null_unless_matches(
        F.trim("cnpj_cpf_socio"), "[0-9*]{3}[0-9]{6}[0-9*]{2}"
    )
    return (
        skew_join(
            read_table(spark, lake, "socios")
            .where(is_partner_kind(PERSON_PARTNER))
            .select(_MENTION_KEY)
            .distinct(),
            company_municipalities,
            "cnpj_basico",
            "left",
        )
        .withColumn("name", F.nullif(normalize_name("nome_socio"), F.lit("")))
        .withColumn("document", F.nullif(document, F.lit(PLACEHOLDER_DOCUMENT)))
    )


def _build_name_frequency_estimator(
    mentions: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that materializes rows with ``bearers``, the expected number of people with each name.

    Tokens are assumed independent. They are counted over all mentions, but only a few names need the estimate.
    """
    person_names = (
        mentions.dropna(subset="name")
        .select("name", F.coalesce("document", "cnpj_basico"))
        .distinct()
    )
    tokens_expr = "posexplode(array_distinct(split(name, ' '))) AS (place, word)"
    count_exprs = F.expr("count(*) AS holders"), F.expr("count_if(place = 0) AS people")
    token_counts, total_people = materialize_with_metrics(
        person_names.selectExpr(tokens_expr).groupBy("word").agg(*count_exprs),
        "coalesce(sum(people), 1)",
    )
    token_frequencies = token_counts.select(
        "word", (F.col("holders") / total_people).alias("share")
    )
    # Decimal sums are order-independent, which keeps the result deterministic across runs.
    expected_count = F.expr(
        f"{total_people} * exp(sum(CAST(ln(share) AS DECIMAL(9, 6)))) AS bearers"
    )

    def add_name_frequency(df: DataFrame) -> DataFrame:
        name_tokens = skew_join(
            df.select("name").distinct().selectExpr("name", tokens_expr),
            token_frequencies,
            "word",
        )
        return materialize(
            skew_join(
                df, name_tokens.groupBy("name").agg(expected_count), "name", "left"
            )
        )

    return add_name_frequency


def _known(complete_mentions: DataFrame, variant_matches: DataFrame) -> DataFrame:
    """Assign a ``person`` to each complete mention. An unmatched spelling is treated as a separate person."""
    return skew_join(
        complete_mentions, variant_matches.drop("name", "uses"), "node", "left"
    ).withColumns(
        {
            "person": F.coalesce("person", "node"),
            "matched_by": F.lit("document_and_name"),
        }
    )


def _get_canonical_names(
    variant_matches: DataFrame, resolved_incomplete: DataFrame
) -> DataFrame:
    """Return the most frequent name, if any, of each ``person`` with multiple spellings or an incomplete mention."""
    confirmed = resolved_incomplete.where("matched_by <> 'unconfirmed'")
    name_counts = union_by_name(
        variant_matches.select("person", "name", "uses"),
        resolved_incomplete.dropna(subset="name").selectExpr(
            "person", "name", "1L AS uses"
        ),
        # A row without a name falls back to the matched person's name.
        confirmed.selectExpr(
            "person", f"substring(person, {_DOCUMENT_LENGTH + 1}) AS name", "0L AS uses"
        ),
    )
    by_person = (
        name_counts.groupBy("person", "name")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("person")
    )
    return by_person.agg(F.expr("min(struct(-uses, name)).name AS person_name"))


def _match_name_variants(
    complete_mentions: DataFrame, add_name_frequency: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Cluster a document's spellings that match after at most one deletion each, given supporting evidence.

    Returns each matched ``node`` with its ``person``, ``name`` and occurrence count (``uses``).
    """
    spelling_counts = materialize(
        complete_mentions.groupBy("document", "name").agg(F.count("*").alias("uses"))
    )
    spellings = spelling_counts.withColumn("node", F.concat("document", "name"))
    candidates = add_name_frequency(
        _filter_fuzzy_candidates(
            spellings.where(F.length("name") >= _MIN_FUZZY_NAME_LENGTH - 1)
        )
    )
    # A typo leaves the prefix or suffix intact, while different people with the same document rarely share either.
    affixes = candidates.selectExpr(
        "*", "explode(array(left(name, 3) || '-', '-' || right(name, 3))) AS intact"
    )
    # Names one character below the minimum length get no deletions, so they only match longer names.
    min_prefix_length = f"IF(length(name) < {_MIN_FUZZY_NAME_LENGTH}, length(name), 0)"
    variants = materialize(
        affixes.selectExpr(
            "*", f"explode(sequence({min_prefix_length}, length(name))) AS kept"
        )
        .withColumn(
            "variant",
            F.expr(
                "document || xxhash64(intact, left(name, kept) || substring(name, kept + 2))"
            ),
        )
        .select("node", "bearers", "variant")
    )
    variant_stats = variants.groupBy("variant").agg(
        F.expr("max(struct(bearers, node)).node AS usual"),
        F.expr("min(node) <> max(node) AS is_shared"),
    )
    shared_variants = materialize(
        skew_join(variants, variant_stats.where("is_shared"), "variant")
    )
    contexts = complete_mentions.selectExpr(
        "node", "explode(array('c' || cnpj_basico, 'm' || municipio)) AS place"
    ).dropna()
    variant_contexts = skew_join(contexts, shared_variants, "node").select(
        "node", "variant", "place"
    )
    representatives = variant_contexts.groupBy("variant", "place").agg(
        F.min("node").alias("usual")
    )
    context_matches = skew_join(variant_contexts, representatives, ["variant", "place"])
    typo_matches = union_by_name(
        context_matches, shared_variants.where(F.col("bearers") < _RARE_NAME_THRESHOLD)
    )
    edges = materialize(
        typo_matches.selectExpr("node AS src", "usual AS dst").distinct()
    )
    components = connected_components(
        edges.selectExpr("explode(array(src, dst)) AS node").distinct(), edges
    )
    return materialize(
        candidates.join(components, "node").selectExpr(
            "node", "component AS person", "name", "uses"
        )
    )


def _filter_fuzzy_candidates(spellings: DataFrame) -> DataFrame:
    """Drop spellings that cannot match another with the same document after at most one deletion each.

    Two deletions leave a third of the common subsequence intact, so six blocking keys eliminate nearly all
    non-matches. Per-character deletion keys are generated only for the remaining candidates.
    """
    name_length = "length(name)"
    third_length = "int(length(name) / 3)"
    reduced_third_length = "int((length(name) - 1) / 3)"
    blocking_keys = [
        *(
            f"{name_length}, '{side}', {side}(name, {third_length})"
            for side in ("left", "right")
        ),
        *(
            f"{name_length} - 1, '{side}', {side}(name, {reduced_third_length})"
            for side in ("left", "right")
        ),
        *(
            f"{name_length} - 1, 'middle', substring(name, {reduced_third_length} + {offset}, {name_length} - 1 - 2 * {reduced_third_length})"
            for offset in (1, 2)
        ),
    ]

    def filter_by_shared_key(
        df: DataFrame, array_expr: str, key_expr: str
    ) -> DataFrame:
        # Only hashes are shuffled. A hash collision just retains an extra candidate.
        keyed = df.selectExpr("*", f"explode({array_expr}) AS piece").selectExpr(
            "xxhash64(node) AS spelling", f"xxhash64(document, {key_expr}) AS key"
        )
        shared_keys = keyed.withColumn(
            "holders", F.count("*").over(Window.partitionBy("key"))
        ).where("holders > 1")
        hashed = df.withColumn("spelling", F.xxhash64("node"))
        return materialize(
            shuffle_join(
                hashed, shared_keys.select("spelling"), "spelling", "left_semi"
            ).drop("spelling")
        )

    candidates = filter_by_shared_key(
        spellings,
        f"array({', '.join(f'xxhash64({key})' for key in blocking_keys)})",
        "piece",
    )
    return filter_by_shared_key(
        candidates,
        f"sequence(0, {name_length})",
        "left(name, piece) || substring(name, piece + 2)",
    )


def _resolve_incomplete_mentions(
    incomplete_mentions: DataFrame, resolved_complete: DataFrame
) -> DataFrame:
    """Resolve each incomplete mention using its strongest match key that identifies exactly one known person.

    Unmatched mentions are grouped into new identities by their broadest key that matches no known person.
    """
    match_keys_expr = (
        f"posexplode(array({', '.join(_MATCH_KEYS.values())})) AS (strength, clue)"
    )
    incomplete_mentions = incomplete_mentions.withColumn(
        "is_rare", F.col("bearers") < _RARE_NAME_THRESHOLD
    )
    # Only rare names are looked up, so any known person's name that matches is also rare.
    resolved_complete = resolved_complete.withColumn("is_rare", F.lit(True))
    lookup_keys = materialize(
        incomplete_mentions.selectExpr(match_keys_expr).dropna().distinct()
    )
    candidates = (
        skew_join(
            resolved_complete.selectExpr("person", match_keys_expr),
            lookup_keys,
            ["strength", "clue"],
            "left_semi",
        )
        .groupBy("strength", "clue")
        .agg(
            F.expr("min(person) AS suspect"),
            F.expr("min(person) = max(person) AS is_only"),
        )
    )
    return (
        skew_join(
            incomplete_mentions.selectExpr("*", match_keys_expr),
            candidates,
            ["strength", "clue"],
            "left",
        )
        .groupBy(*_MENTION_KEY, "name")
        .agg(
            F.expr("min(struct(strength, suspect)) FILTER (WHERE is_only) AS found"),
            F.expr(
                "max(struct(strength, clue)) FILTER (WHERE clue IS NOT NULL AND suspect IS NULL) AS free"
            ),
        )
        .select(
            *_MENTION_KEY,
            "name",
            F.coalesce(
                "found.suspect", F.to_json("free"), F.to_json(F.struct(*_MENTION_KEY))
            ).alias("person"),
            F.coalesce(
                F.get(F.lit(list(_MATCH_KEYS)), "found.strength"), F.lit("unconfirmed")
            ).alias("matched_by"),
        )
    )
