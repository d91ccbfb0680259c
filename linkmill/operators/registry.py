"""The registry of enrichment sources, and the match rules stored in it as JSON."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, posexplode, when

from linkmill.functions.json import is_json, parse_objects
from linkmill.operators.rules import MatchSpec, Rule
from linkmill.sources.schemas import REGISTRY_FIELDS, SourceTable

# Company columns that a rule may compare, mapped to their score name prefixes in the match evidence.
SCORE_STEMS = {
    "id": "id",
    "company_name": "name",
    "city": "city",
    "address_line_1": "address",
}


def with_rejection_reason(registrations: DataFrame) -> DataFrame:
    """Add a ``rejection`` column with the first validation error, or null if the registration is valid."""
    missing_errors = [
        when(isnull(name), f"{name} is missing")
        for name in ("source_id", *REGISTRY_FIELDS)
    ]
    json_error = when(~is_json("match_config"), "match_config is not valid JSON")
    return registrations.withColumn("rejection", coalesce(*missing_errors, json_error))


def upsert_sources(registry: DataFrame, registrations: DataFrame) -> DataFrame:
    """Upsert valid registrations into the registry in ``registration_id`` order.

    A source's first registration sets its table and creation time; later ones update only its display name and rules.
    """
    updates = registrations.groupBy(col("source_id").alias("id")).agg(
        expr(
            "min_by(struct(source_table, true AS is_active, submitted_at), registration_id) AS first"
        ),
        expr("max_by(struct(display_name, match_config), registration_id) AS last"),
    )
    return (
        registry.withColumn("is_known", lit(True))
        .join(updates, "id", "full")
        .selectExpr(
            "id",
            "coalesce(last.display_name, display_name) AS display_name",
            "if(is_known, source_table, first.source_table) AS source_table",
            "coalesce(last.match_config, match_config) AS match_config",
            "if(is_known, is_active, first.is_active) AS is_active",
            "if(is_known, created_at, first.submitted_at) AS created_at",
        )
    )


def parse_rules(registry: DataFrame) -> DataFrame:
    """Return one typed row per source and rule, with an ``is_valid`` flag. An unparseable rule list yields no rows."""
    rules = parse_objects(
        "match_config",
        "sourceField string, targetField string, matchType string, weight variant",
    )
    typed_rules = registry.select(
        "id", posexplode(rules).alias("place", "rule")
    ).selectExpr(
        "id AS source_id",
        "place + 1 AS rule_number",
        "rule.sourceField AS source_field",
        "rule.targetField AS target_field",
        "rule.matchType AS match_type",
        # Cast via JSON text to accept only numbers: a numeric string keeps its quotes and casts to null.
        "try_cast(to_json(rule.weight) AS double) AS weight",
    )
    valid_expr = "source_field != '' AND target_field != '' AND match_type IN ('fuzzy', 'exact') AND weight BETWEEN 0 AND 1"
    return typed_rules.selectExpr("*", f"coalesce({valid_expr}, false) AS is_valid")


def spec_from_rules(rule_rows: Sequence[Row], table: SourceTable) -> MatchSpec:
    """Build a match spec from one source's :func:`parse_rules` rows. Raise ValueError if the rules are invalid."""
    rules = []
    for row in sorted(rule_rows, key=lambda row: row.rule_number):
        if not row.is_valid:
            raise ValueError(
                f"rule {row.rule_number} lacks a field, a known match type or a weight from 0 to 1"
            )
        if row.source_field not in (table.key, *table.fields):
            raise ValueError(f"{row.source_field} is not a text column of {table.name}")
        if row.target_field not in SCORE_STEMS:
            raise ValueError(
                f"{row.target_field} is not a text column of the companies"
            )
        is_fuzzy = row.match_type == "fuzzy"
        score_col = (
            f"{SCORE_STEMS[row.target_field]}_{'similarity' if is_fuzzy else 'match'}"
        )
        if any(rule.score == score_col for rule in rules):
            score_col = f"{score_col}_{row.rule_number}"
        rules.append(
            Rule(score_col, row.target_field, row.source_field, is_fuzzy, row.weight)
        )
    return MatchSpec(tuple(rules), table.key)


def match_config(spec: MatchSpec) -> str:
    """Serialise the spec's rules to the registry's JSON format."""
    return json.dumps(
        [
            {
                "sourceField": rule.source_field,
                "targetField": rule.target_field,
                "matchType": "fuzzy" if rule.fuzzy else "exact",
                "weight": rule.weight,
            }
            for rule in spec.rules
        ]
    )
