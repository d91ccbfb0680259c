"""Change data capture (CDC): deduplicate change logs to the latest change per key and merge them into a table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, max_by, struct, when

from linkmill.operators.summaries import summary_defaults
from linkmill.sources.schemas import (
    COMPANY_FIELDS,
    IN_SCOPE,
    PERMIT_FIELDS,
    PERMIT_KEY,
    RECEIPTS,
)

INSERT = "insert"
DELETE = "delete"


def _get_latest_changes(
    changes: DataFrame, key: str, *value_columns: Column | str
) -> DataFrame:
    payload = struct(
        "change_id", (col("change_kind") == DELETE).alias("is_deleted"), *value_columns
    )
    latest = max_by(payload, struct("changed_at", "change_id"))
    return changes.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


def _scope_or_default() -> Column:
    return coalesce(IN_SCOPE, lit(True)).alias(IN_SCOPE)


def latest_company_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per company ``id`` by event time: ``change_id``, ``is_deleted`` and the new values.

    Out-of-order and duplicate events do not affect the result. Also works as a streaming aggregation.
    """
    return _get_latest_changes(
        changes, "company_id", *COMPANY_FIELDS, _scope_or_default()
    ).withColumnRenamed("company_id", "id")


def latest_permit_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per permit number by event time: ``change_id``, ``is_deleted`` and the new values."""
    return _get_latest_changes(changes, PERMIT_KEY, *PERMIT_FIELDS, *RECEIPTS)


def company_inserts(changes: DataFrame) -> DataFrame:
    """Return company insert events, including redeliveries, defaulting a null scope flag to true."""
    inserts = changes.filter(col("change_kind") == INSERT)
    return inserts.select(
        "change_id", "changed_at", "company_id", *COMPANY_FIELDS, _scope_or_default()
    )


def _any_column_changed(columns: tuple[str, ...]) -> Column:
    return reduce(or_, (expr(f"NOT ({name} <=> change.{name})") for name in columns))


def _merge_changes(
    table: DataFrame,
    latest: DataFrame,
    key: str,
    columns_by_effect: dict[str, tuple[str, ...]],
) -> DataFrame:
    """Upsert changes into the table, adding ``last_change_id`` and ``effect``. Deleted rows are kept and flagged.

    ``columns_by_effect`` maps each effect to the columns whose changes trigger it, highest priority first.
    """
    changes = latest.select(key, struct(*latest.columns).alias("change"))
    joined = table.withColumn("is_stored", lit(True)).join(changes, key, "full")
    effect = when(isnull("change"), "none").when(col("change.is_deleted"), "deleted")
    effect = effect.when(isnull("is_stored"), "new")
    for effect_name, columns in columns_by_effect.items():
        effect = effect.when(_any_column_changed(columns), effect_name)
    update_columns = {
        name for columns in columns_by_effect.values() for name in columns
    }
    merged_columns = [
        (
            expr(f"if(change IS NULL, {name}, change.{name}) AS {name}")
            if name in update_columns
            else name
        )
        for name in table.columns
    ]
    return joined.filter("is_stored OR NOT change.is_deleted").select(
        *merged_columns,
        col("change.change_id").alias("last_change_id"),
        effect.otherwise("none").alias("effect"),
    )


def merge_companies(companies: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge in :func:`latest_company_changes`. ``effect`` is 'new', 'rematch', 'deleted' or 'none'.

    Existing companies keep their summary columns; new companies get the defaults.
    """
    merged = _merge_changes(
        companies, latest, "id", {"rematch": (*COMPANY_FIELDS, IN_SCOPE)}
    )
    is_new = col("effect") == "new"
    return merged.withColumns(
        {
            name: when(is_new, default).otherwise(col(name))
            for name, default in summary_defaults().items()
        }
    )


def merge_permits(permits: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge in :func:`latest_permit_changes`. ``effect`` is 'new', 'rematch', 'receipts', 'deleted' or 'none'."""
    return _merge_changes(
        permits, latest, PERMIT_KEY, {"rematch": PERMIT_FIELDS, "receipts": RECEIPTS}
    )


def finalise_merge(merged: DataFrame) -> DataFrame:
    """Drop deleted rows and metadata columns from a merge result."""
    return merged.filter("effect != 'deleted'").drop("last_change_id", "effect")


def deleted_companies(merged: DataFrame) -> DataFrame:
    """Return the ``company_id`` of each company deleted by a merge. These deletes must cascade to their links."""
    return merged.filter("effect = 'deleted'").selectExpr("id AS company_id")
