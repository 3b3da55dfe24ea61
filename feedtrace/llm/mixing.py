"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for each allowed epoch. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's target. All queues are range-sorted
together by finish time and truncated at the total budget, so every segment of the mix, not just the whole, follows the
targets. Running totals are computed over sorted ranges, so neither a large source nor a large number of sources
creates a single-task bottleneck.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedtrace.operators.skew import lookup_join, with_running_totals
from feedtrace.workspace import Snapshot, materialize, scratch_space

_WORD = r"[^\x20\x09-\x0D]+"


def _queue_key(source: Column) -> Column:
    """Build a non-null queue key that preserves the sort order of ``source``, with nulls last."""
    return coalesce(concat(lit("+"), source), lit("-"))


def _entry_key() -> Column:
    """Build the join key for a queue entry. Using a struct makes the join null-safe for ids."""
    content_hash = xxhash64(_queue_key(col("source")), "text")
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, with distinct ``entries``, per-source ``targets`` and the ``schedule`` of selected entries."""

    entries: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken`` for each input row."""
        selection_counts = self.schedule.groupBy("entry").agg(count("*").alias("times"))
        entry_usage = lookup_join(
            self.entries.join(selection_counts, "entry", "left"),
            self.targets,
            ["queue"],
        )
        return entry_usage.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        ).selectExpr(
            "entry.doc_id",
            "size",
            "source_size",
            "target",
            "size * zeroifnull(times) AS taken",
        )

    def documents(self, docs: DataFrame, start_column: str | None = None) -> DataFrame:
        """Return the rows of the planned ``docs``, repeated once for each time they are scheduled.

        If given, ``start_column`` holds each row's word offset in the mix; sort by it to get the scheduled order.
        """
        selected = docs.select(
            _entry_key().alias("entry"), struct("*").alias("row")
        ).join(self.schedule, "entry")
        if start_column:
            selected = selected.withColumn(
                "row", col("row").withField(start_column, col("start"))
            )
        return selected.select("row.*")


def _weighted(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        queue_keys = array(
            *(_queue_key(lit(source).cast("string")) for source in weights)
        )
        weight_by_queue = map_from_arrays(
            queue_keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn("weight", zeroifnull(weight_by_queue[col("queue")]))
    numbered = with_running_totals(sources, [], ["queue"], number=lit(1))
    round_robin_weight = lit([float(weight) for weight in weights])[
        (col("number") - 1) % len(weights)
    ]
    return numbered.withColumn("weight", round_robin_weight).drop("number")


def _allocate_budget(
    weighted_sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` by weight, redistributing any excess over ``max_epochs`` times a source's size.

    Uses water-filling: sources saturate in order of capacity per unit weight. The first unsaturated source and all
    later ones share the remaining budget at the same level per unit weight. A candidate level is computed for each
    possible cutoff, and the correct level is their maximum.
    """
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    sources = Snapshot(
        weighted_sources, limit=zeroifnull(F.sum(when(weight > 0, capacity)))
    )
    active_sources = sources.rows.filter(weight > 0).withColumn(
        "order", -capacity / weight
    )
    running_totals = with_running_totals(
        active_sources, [], ["order", "queue"], open_limit=capacity, open_weight=weight
    )
    remaining_budget = budget - (sources.totals["limit"] - col("open_limit"))
    level = (
        running_totals.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )
    return sources.rows.select(
        "queue",
        "source_size",
        least(capacity.cast("double"), level * weight).alias("target"),
    )


def _schedule(
    entries: DataFrame, targets: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per scheduled occurrence of each ``entry``, with its word offset in the mix as ``start``."""
    word_count = col("words")
    queued = (
        entries.filter("size > 0")
        .selectExpr(
            "entry",
            "queue",
            "size * copies AS words",
            f"explode(sequence(1, {max_epochs})) AS epoch",
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "entry"))
    )
    with_queue_totals = with_running_totals(
        queued, ["queue"], ["epoch", "draw", "entry"], served=word_count
    )
    with_finish_times = lookup_join(
        with_queue_totals, targets.filter("target > 0"), ["queue"]
    ).selectExpr("entry", "words", "queue", "served", "served / target AS finish")
    merged = with_running_totals(
        materialize(with_finish_times),
        [],
        ["finish", "queue", "served"],
        end=word_count,
    )
    return merged.filter(col("end") - word_count / 2 <= budget).select(
        "entry", (col("end") - word_count).alias("start")
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the word count of ``docs``, using each document at most ``max_epochs`` times.

    ``weights`` is either a mapping from ``source`` to weight (unlisted sources get 0) or a list assigned round-robin to
    the sources in code point order. Documents are never split; the one that crosses the budget is included if at least
    half of it fits. Words are separated by ASCII whitespace. A null source is treated as its own source and sorts last.
    Null or blank texts have size 0 and are never selected. Null ids are treated like any other id, and duplicate rows
    are selected or skipped together. Ties in finish time are broken by source order, so the plan is deterministic for
    the same rows and ``seed``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "A mix needs weights and a budget that aren't negative, and at least one epoch."
        )
    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("long")
    doc_sizes = docs.select(
        _entry_key().alias("entry"),
        _queue_key(col("source")).alias("queue"),
        word_count.alias("size"),
    )
    total_words = F.sum(col("size") * col("copies"))
    with scratch_space(docs.sparkSession):
        entries = Snapshot(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies")),
            words=total_words,
        )
        budget = float(budget_share * (entries.totals["words"] or 0))
        sources = entries.rows.groupBy("queue").agg(total_words.alias("source_size"))
        targets = Snapshot(
            _allocate_budget(_weighted(sources, weights), budget, max_epochs)
        ).keep()
        return MixPlan(
            entries.keep(),
            targets,
            Snapshot(_schedule(entries.rows, targets, budget, max_epochs, seed)).keep(),
        )
