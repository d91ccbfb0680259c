"""A persistent index of permit or company names, so that searches do not need to re-index them.

The index is stored as three tables: each block's distinct names with their trigrams, their postings, and the
trigram frequencies at build time. The frequencies only determine bucket assignment, so they need no update
when names are added or removed; an unseen trigram is treated as rare.

A large index is sharded instead. It stores each name's anchors in that name's row and has no postings table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lit, xxhash64

from linkmill.functions.confidence import MIN_CONFIDENCE
from linkmill.operators import changes
from linkmill.operators.links import is_matchable
from linkmill.operators.name_search import (
    IS_WITHIN_BLOCK,
    in_blocks,
    name_thresholds,
    prepare_records,
)
from linkmill.operators.ranking import with_position
from linkmill.operators.rules import PERMIT_SPEC
from linkmill.operators.shards import (
    anchor_buckets,
    trigram_frequencies,
    trigram_order,
    with_anchors,
)
from linkmill.operators.signatures import paired_signatures
from linkmill.operators.similarity_join import (
    MAX_SIGNED_TEXTS,
    MIN_SIZING_STRIDE,
    TOLERANCE,
    ShardedJoin,
    SignatureJoin,
    SimilarityJoin,
    TextSimilarityJoin,
    Texts,
    prepare_join_side,
    needed_buckets,
    sample_texts,
    hash_trigrams,
    with_tokens,
)
from linkmill.operators.skew import with_join_hint
from linkmill.sources import scratch
from linkmill.sources.schemas import PERMIT_KEY, PERMITS
from linkmill.sources.store import Release, Tables

KEY_BYTES = 32

# Storage layout version. An index with a different postings layout is rebuilt.
LAYOUT = 2

# Above this many probe names, so much of the index is hit that prefiltering costs more than it saves.
MAX_NARROWING_TEXTS = 10_000

_ENTRY = ["is_left", "block", "asked", "text", "threshold"]


@dataclass(frozen=True)
class NameIndex:
    """Name index on the permit or company ``table``, for standard matches at or above ``min_confidence``."""

    table: str = PERMITS
    min_confidence: Decimal = MIN_CONFIDENCE

    def sync(self, release: Release) -> None:
        """Build the index if it is missing or incompatible; otherwise apply changes other jobs made to its table."""
        state = self._state(release)
        required_thresholds = self._wanted_thresholds()
        if not state or any(
            new and (old is None or old > new)
            for old, new in zip(state["thresholds"], required_thresholds)
        ):
            texts = Texts.of(
                self._entries(release.read(self.table), required_thresholds)
            )
            is_sharded = texts.count > MAX_SIGNED_TEXTS
            (self._build_sharded if is_sharded else self._build_signed)(release, texts)
            release.set_note(
                self._name(),
                {
                    "thresholds": required_thresholds,
                    "added": 0,
                    "layout": LAYOUT,
                    "sharded": is_sharded,
                },
            )
        elif not self._is_current(release):
            negated_entries = release.read(self._name("texts")).selectExpr(
                *_ENTRY, "-copies AS copies"
            )
            self._add(
                release,
                negated_entries.union(
                    self._counted(release, release.read(self.table), 1)
                ),
            )
        self.mark_current(release)

    def apply_changes(self, release: Release, latest_changes: DataFrame) -> DataFrame:
        """Merge the latest changes into the table and the index, and return the rows that changed.

        Only those rows and their names are written. Names already in the index are not tokenised again.
        """
        was_current = self._is_current(release)
        key, merge = (
            (PERMIT_KEY, changes.merge_permits)
            if self.table == PERMITS
            else ("id", changes.merge_companies)
        )
        latest_changes, _ = scratch.materialize_with_count(latest_changes)
        existing = scratch.checkpoint(
            release.read(self.table).join(latest_changes, key, "left_semi")
        )
        changed, count = scratch.materialize_with_count(
            merge(existing, latest_changes).filter("effect != 'none'")
        )
        if count:
            release.upsert(
                self.table, changes.finalise_merge(changed), changed.select(key)
            )
        if count and was_current:
            old_rows = existing.join(changed, key, "left_semi")
            new_rows = changes.finalise_merge(changed)
            self._add(
                release,
                self._counted(release, old_rows, -1).union(
                    self._counted(release, new_rows, 1)
                ),
            )
            self.mark_current(release)
        self.sync(release)
        return changed

    def mark_current(self, release: Release) -> None:
        """Record that the index is in sync with the release's version of the table."""
        release.set_note(
            self._name(),
            release.note(self._name()) | {"version": release.version(self.table)},
        )

    def join(self, tables: Tables) -> SimilarityJoin:
        """Return a similarity join for the matcher that reads the indexed side's names from the index."""
        if not self._is_current(tables):
            raise ValueError(
                f"the name index of {self.table} is missing or out of date; sync it first"
            )
        probe = (
            self._probe_shards if self._state(tables).get("sharded") else self._probe
        )
        return lambda targets, sources: probe(
            tables, targets if self.table == PERMITS else sources
        )

    def _build_signed(self, release: Release, texts: Texts) -> None:
        release.overwrite(self._name("texts"), with_tokens(texts.rows))
        release.overwrite(self._name("frequencies"), texts.frequencies())
        release.overwrite(self._name("postings"), self._postings(release, texts))

    def _build_sharded(self, release: Release, texts: Texts) -> None:
        release.overwrite(
            self._name("frequencies"), trigram_frequencies(texts.sample(texts.stride()))
        )
        release.overwrite(
            self._name("texts"), with_anchors(texts.rows, self._order(release))
        )
        release.withdraw(self._name("postings"))

    def _order(self, tables: Tables) -> np.ndarray:
        return trigram_order(tables.read(self._name("frequencies")))

    def _state(self, tables: Tables) -> dict:
        state = tables.note(self._name(), {})
        return state if state.get("layout") == LAYOUT else {}

    def _is_current(self, tables: Tables) -> bool:
        return self._state(tables).get("version") == tables.version(self.table)

    def _probe(self, tables: Tables, names: DataFrame) -> TextSimilarityJoin:
        """Join the names to the index, prefiltering its postings and texts when the probe side is small."""
        within_sql, across_sql = (
            f"{threshold or 1}D - {TOLERANCE}D"
            for threshold in tables.note(self._name())["thresholds"]
        )
        # Both sides must be indexed at the same threshold to share buckets, regardless of the requested similarity.
        index_threshold = expr(f"if({IS_WITHIN_BLOCK}, {within_sql}, {across_sql})")
        texts = Texts.of(
            prepare_join_side(names, is_left=True).withColumn(
                "threshold", index_threshold
            )
        )
        probes = self._postings(tables, texts)
        index_postings = tables.read(self._name("postings"))
        index_texts = tables.read(self._name("texts"))
        if texts.count <= MAX_NARROWING_TEXTS:
            probes, _ = scratch.materialize_with_count(probes)
            index_postings, count = _filter_by_probe_buckets(
                index_postings, probes, needed_buckets
            )
            ids = with_join_hint(
                index_postings.select("id").distinct(), count * KEY_BYTES
            )
            texts = Texts.measured(
                texts.rows.unionByName(index_texts.join(ids, "id", "left_semi"))
            )
        else:
            texts = texts.including(index_texts)
        postings = probes.unionByName(index_postings)
        stride = texts.stride(MIN_SIZING_STRIDE)
        sampled = postings.filter(f"pmod(xxhash64(is_left, id), {stride}) = 0")
        return SignatureJoin(
            texts, postings, lambda: sampled, stride, is_swapped=self.table != PERMITS
        )

    def _probe_shards(self, tables: Tables, names: DataFrame) -> TextSimilarityJoin:
        """Like :meth:`_probe`, for an index whose names are routed to shards by their stored anchors."""
        texts = Texts.of(prepare_join_side(names, is_left=True))
        order = self._order(tables)
        probes = with_anchors(texts.rows, order)
        index_texts = tables.read(self._name("texts"))
        if texts.count <= MAX_NARROWING_TEXTS:
            index_texts, _ = _filter_by_probe_buckets(
                index_texts, probes, anchor_buckets
            )
        all_texts = texts.including(index_texts.drop("anchors"))
        stride = all_texts.stride(MIN_SIZING_STRIDE)
        sampled = with_anchors(texts.sample(stride), order).unionByName(
            sample_texts(index_texts, stride)
        )
        return ShardedJoin(
            all_texts.count,
            probes.unionByName(index_texts),
            sampled,
            stride,
            order,
            self.table != PERMITS,
        )

    def _add(self, release: Release, entries: DataFrame) -> None:
        """Apply the entries' ``copies`` as signed reference count deltas, removing names whose count reaches zero."""
        deltas = (
            entries.groupBy(_ENTRY)
            .agg(F.sum("copies").alias("gained"))
            .filter("gained != 0")
        )
        deltas, count = scratch.materialize_with_count(deltas)
        if not count:
            return
        existing = scratch.checkpoint(
            _lookup_by_text_hash(release.read(self._name("texts")), deltas, count)
        )
        updated = (
            deltas.join(existing, _ENTRY)
            .withColumn("copies", col("copies") + col("gained"))
            .drop("gained")
        )
        state = release.note(self._name())
        # Ids from the initial build count up from 0; ids added later count down from -1.
        new_entries = (
            with_position(
                deltas.join(existing, _ENTRY, "left_anti"), ["block", "text"], "id"
            )
            .withColumn("id", -col("id") - state["added"])
            .withColumnRenamed("gained", "copies")
        )
        if state.get("sharded"):
            new_texts = Texts.measured(
                new_entries.withColumn("tokens", lit(None).cast("array<bigint>"))
            )
            inserts = with_anchors(new_texts.rows, self._order(release))
        else:
            new_entries = new_entries.join(
                existing.groupBy("text").agg(first("tokens").alias("tokens")),
                "text",
                "left",
            )
            new_texts = Texts.measured(
                new_entries.withColumn(
                    "tokens", coalesce("tokens", hash_trigrams("text"))
                )
            )
            inserts = new_texts.rows
            deleted_ids = updated.filter("copies = 0").select("id")
            release.upsert(
                self._name("postings"), self._postings(release, new_texts), deleted_ids
            )
        release.upsert(
            self._name("texts"),
            updated.filter("copies > 0").unionByName(inserts),
            updated.select("id"),
        )
        release.set_note(
            self._name(), state | {"added": state["added"] + new_texts.count}
        )

    def _postings(self, tables: Tables, texts: Texts) -> DataFrame:
        return paired_signatures(texts.dealt(), tables.read(self._name("frequencies")))

    def _counted(self, tables: Tables, df: DataFrame, count_delta: int) -> DataFrame:
        return self._entries(df, tables.note(self._name())["thresholds"]).withColumn(
            "copies", lit(count_delta)
        )

    def _entries(self, df: DataFrame, thresholds: list[float | None]) -> DataFrame:
        df, side = (
            (df, "source")
            if self.table == PERMITS
            else (df.filter(is_matchable()), "target")
        )
        return prepare_join_side(
            in_blocks(prepare_records(df, PERMIT_SPEC, side), PERMIT_SPEC, *thresholds),
            is_left=False,
        )

    def _wanted_thresholds(self) -> list[float | None]:
        """Return the within-city and cross-city thresholds.

        Names are always indexed by city too, because searches at higher confidence thresholds require it.
        """
        within_threshold, across_threshold = name_thresholds(
            PERMIT_SPEC, self.min_confidence
        )
        return [within_threshold or across_threshold, across_threshold]

    def _name(self, *suffixes: str) -> str:
        return "_".join(
            ["permit" if self.table == PERMITS else "company", "name_index", *suffixes]
        )


def _lookup_by_text_hash(index: DataFrame, entries: DataFrame, count: int) -> DataFrame:
    """Semi-join the index to the ``count`` entries on text hash, so only their hashes are broadcast or shuffled."""
    hashes = with_join_hint(
        entries.selectExpr("xxhash64(text) AS text_hash"), count * KEY_BYTES
    )
    return index.join(hashes, xxhash64("text") == col("text_hash"), "left_semi")


def _filter_by_probe_buckets(
    index: DataFrame,
    probes: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return the distinct index rows that share a ``bucket`` with any probe, and their count."""
    buckets, count = scratch.materialize_with_count(
        assign_buckets(probes).select("bucket").distinct()
    )
    matching_rows = assign_buckets(index).join(
        with_join_hint(buckets, count * KEY_BYTES), "bucket", "left_semi"
    )
    return scratch.materialize_with_count(
        matching_rows.select(index.columns).distinct()
    )
