"""Learn blocking rules: cheap keys that retain true matches while filtering out most other pairs.

Rules are selected by greedy weighted set cover (Bilenko, Kamath and Mooney, ICDM 2006). Selection needs only
two Spark aggregates: pairs per rule over the full tables, and true matches per set of matching keys.
"""

from collections.abc import Callable, Mapping
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count_if,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    sort_array,
    soundex,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkmill.functions.text import (
    city_key,
    house_number,
    null_to_empty,
    remove_legal_forms,
)
from linkmill.operators.links import is_matchable
from linkmill.operators.reviews import is_held_out, labelled_pairs
from linkmill.operators.skew import repartition_small_scan
from linkmill.sources import scratch
from linkmill.sources.schemas import COMPANY_FIELDS, PERMIT_FIELDS, PERMIT_KEY

BlockingRule = tuple[str, ...]
MatchCounts = Mapping[frozenset[str], int]


def _word(text: Column, index: int) -> Column:
    return get(split(text, " "), index)


# Maps each blocking key to its input field and extractor. Legal forms are removed from names beforehand.
BLOCKING_KEYS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "name_words": ("name", lambda name: array_join(sort_array(split(name, " ")), " ")),
    "name_first_word": ("name", lambda name: _word(name, 0)),
    "name_second_word": ("name", lambda name: _word(name, 1)),
    "name_sound": ("name", lambda name: soundex(_word(name, 0))),
    "city": ("city", city_key),
    "house_number": ("address", house_number),
    "street": (
        "address",
        lambda address: regexp_extract(lower(address), r"\p{L}{4,}", 0),
    ),
}

# A rule is a single key, or two keys from different fields that must both match.
CANDIDATE_RULES = [(key,) for key in BLOCKING_KEYS] + [
    (a, b)
    for a, b in combinations(BLOCKING_KEYS, 2)
    if BLOCKING_KEYS[a][0] != BLOCKING_KEYS[b][0]
]


class ChosenRule(NamedTuple):
    """A selected rule and its candidate pair count, with the cumulative pair share and recall up to this rule."""

    rule_number: int
    rule: str
    rule_pairs: int
    pair_share: float
    training_recall: float
    held_out_recall: float | None


def learn_rules(
    reviews: DataFrame,
    companies: DataFrame,
    permits: DataFrame,
    max_rules: int,
    target_recall: float,
) -> list[ChosenRule]:
    """Greedily select rules by recall gain per unit cost, until ``target_recall`` or ``max_rules`` is reached."""
    companies, company_counts = scratch.measure(
        repartition_small_scan(companies).select(
            "id",
            is_matchable().alias("is_matchable"),
            _build_blocking_keys(*COMPANY_FIELDS).alias("company"),
        ),
        matchable=count_if("is_matchable"),
    )
    permits, permit_counts = scratch.measure(
        repartition_small_scan(permits).select(
            PERMIT_KEY, _build_blocking_keys(*PERMIT_FIELDS).alias("permit")
        )
    )
    pair_counts = _count_pairs_per_rule(
        companies.filter("is_matchable").select("company.*"), permits.select("permit.*")
    )
    training, held_out = _count_true_matches(
        labelled_pairs(reviews, companies, permits)
    )
    total_pairs = max(1, company_counts["matchable"] * permit_counts["rows"])
    # Each rule costs a shuffle of both tables in addition to the candidate pairs it generates.
    shuffle_cost = company_counts["rows"] + permit_counts["rows"]

    rules, report = [], []
    while (
        training
        and len(rules) < max_rules
        and (recall := _compute_recall(rules, training)) < target_recall
    ):
        gains = {
            rule: (_compute_recall([*rules, rule], training) - recall)
            / (pair_counts[rule] + shuffle_cost)
            for rule in CANDIDATE_RULES
        }
        best_rule = max(gains, key=gains.get)
        if not gains[best_rule]:
            break
        rules.append(best_rule)
        pair_share = min(1.0, sum(pair_counts[rule] for rule in rules) / total_pairs)
        recalls = _compute_recall(rules, training), _compute_recall(rules, held_out)
        report.append(
            ChosenRule(
                len(rules),
                " & ".join(best_rule),
                int(pair_counts[best_rule]),
                pair_share,
                *recalls,
            )
        )
    return report


def _build_blocking_keys(name_col: str, city_col: str, address_col: str) -> Column:
    """Build a struct of a record's blocking keys, with null for missing or empty values."""

    def build_key_struct(clean_name: Column) -> Column:
        fields = {
            "name": clean_name,
            "city": col(city_col),
            "address": null_to_empty(address_col),
        }
        values = {
            key: extract(fields[field])
            for key, (field, extract) in BLOCKING_KEYS.items()
        }
        return struct(
            *(when(value != "", value).alias(key) for key, value in values.items())
        )

    return transform(array(remove_legal_forms(name_col)), build_key_struct)[0]


def _count_pairs_per_rule(
    target_keys: DataFrame, source_keys: DataFrame
) -> dict[BlockingRule, float]:
    """Count each rule's candidate pairs from block sizes, without materialising the pairs."""
    block_keys_sql = ", ".join(" || '|' || ".join(rule) for rule in CANDIDATE_RULES)
    all_keys = target_keys.withColumn("is_target", lit(True)).union(
        source_keys.withColumn("is_target", lit(False))
    )
    pair_counts = (
        all_keys.selectExpr(
            "is_target", f"posexplode(array({block_keys_sql})) AS (rule, block)"
        )
        .filter("block IS NOT NULL")
        .groupBy("rule", xxhash64("block"))
        .agg(expr("double(count_if(is_target)) * count_if(NOT is_target) AS pairs"))
        .groupBy("rule")
        .sum("pairs")
    )
    return dict.fromkeys(CANDIDATE_RULES, 0.0) | {
        CANDIDATE_RULES[index]: count for index, count in pair_counts.collect()
    }


def _count_true_matches(labelled: DataFrame) -> tuple[MatchCounts, MatchCounts]:
    """Count true matches per set of matching keys, separately for training and held-out companies."""
    matching_keys = array_compact(
        array(
            *(
                expr(f"if(company.{key} = permit.{key}, '{key}', NULL)")
                for key in BLOCKING_KEYS
            )
        )
    )
    training, held_out = {}, {}
    for in_held_out, keys, count in (
        labelled.filter("is_match")
        .groupBy(is_held_out("id"), matching_keys)
        .count()
        .collect()
    ):
        (held_out if in_held_out else training)[frozenset(keys)] = count
    return training, held_out


def _compute_recall(
    rules: list[BlockingRule], match_counts: MatchCounts
) -> float | None:
    covered_count = sum(
        count
        for keys, count in match_counts.items()
        if any(keys.issuperset(rule) for rule in rules)
    )
    return covered_count / sum(match_counts.values()) if match_counts else None
