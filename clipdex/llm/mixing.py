"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled for each epoch. A document's virtual finish time
is the source's cumulative size up to and including it, divided by the source's weight. All queues
are range-sorted by that time and truncated at the budget. Every prefix of this order has the target
mixture, and once a source is exhausted, its share is redistributed to the others by weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    xxhash64,
    zeroifnull,
)

from clipdex.llm.rows import attach_rows, row_key, stratum_key
from clipdex.operators.joins import Lookup, join_lookup, get_shuffle_partitions
from clipdex.operators.ordering import add_row_numbers, add_running_totals
from clipdex.sources.workspace import save_step


def word_count(text: Column) -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    numbered = add_row_numbers(
        docs.select(stratum_key("source")).distinct(), [], ["stratum"]
    )
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return numbered.select(col("stratum.value").alias("source"), weight.alias("weight"))


class MixPlan:
    """A sampling plan for a data mix, computed from sizes and digests without shuffling text.

    ``docs`` has ``doc_id``, ``source`` and any columns referenced by ``size``, which defaults to
    the word count of ``text``. ``weights`` has ``source`` and ``weight``. The size of the mix is
    ``budget_share`` times the total input size, rounded to the nearest document, and each document
    appears at most ``max_epochs`` times. The result depends on the rows and the seed, not on
    partitioning.

    A null source is treated as a regular source. Multiple weights for a source are summed. Sources
    without a positive weight and documents with a null or zero size are never sampled. Duplicate
    rows count as separate documents, other columns pass through, and empty input gives an empty mix.

    ``schedule`` has one row per sampled copy: ``doc_id``, 1-based ``epoch``, ``size``, and
    ``offset``, the cumulative size of all preceding rows in the mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        budget_share: float = 1.0,
        max_epochs: int = 1,
        size: Column | None = None,
        seed: int = 0,
    ):
        if budget_share < 0 or max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative, and max_epochs at least 1"
            )
        size = word_count(col("text")) if size is None else size
        self._docs, self._max_epochs = docs, max_epochs
        self._items = save_step(
            docs.select(
                "doc_id",
                stratum_key("source"),
                greatest(size.cast("bigint"), lit(0)).alias("size"),
                row_key(),
                monotonically_increasing_id().alias("serial"),
            )
        )
        source_sizes = self._items.groupBy("stratum").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(stratum_key("source")).agg(
            F.sum("weight").alias("weight")
        )
        self._sources = Lookup(
            source_sizes.join(
                source_weights.filter(col("weight") > 0), "stratum", "left"
            ),
            total=zeroifnull(F.sum("source_size")),
        )
        self.budget = budget_share * self._sources.figures["total"]
        self.schedule = save_step(self._queue(seed))

    def rows(self) -> DataFrame:
        """Return the sampled documents with all columns, one row per copy, in schedule order.

        Offsets are below the budget, so rows are partitioned into equal-width offset ranges. This
        gives roughly balanced partitions and avoids the extra pass over the texts that a global
        sort needs to sample its range boundaries.
        """
        num_partitions = get_shuffle_partitions(self._docs.sparkSession)
        partition_id = floor(col("offset") / max(self.budget / num_partitions, 1)).cast(
            "int"
        )
        sampled = attach_rows(self.schedule, self._docs)
        return (
            sampled.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("offset")
            .select("row.*")
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        sampled_sizes = self.schedule.groupBy("serial").agg(
            F.sum("size").alias("taken")
        )
        return (
            join_lookup(self._items, self._targets(), ["stratum"], "left")
            .join(sampled_sizes, "serial", "left")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
            )
        )

    def _queue(self, seed: int) -> DataFrame:
        size = col("size")
        copies = (
            self._sources.join_to(self._items.filter(size > 0), ["stratum"])
            .filter(col("weight").isNotNull())
            .withColumn("epoch", explode(sequence(lit(1), lit(self._max_epochs))))
            .withColumn("shuffle_key", xxhash64(lit(seed), "epoch", "row_key"))
        )
        passthrough_cols = ["doc_id", "row_key", "serial", "epoch", "size"]
        finish_time = (col("running_size") / col("weight")).alias("finish_time")
        queued = add_running_totals(
            copies, ["stratum"], ["epoch", "shuffle_key", "serial"], ["size"]
        )
        with_finish_time = queued.select(*passthrough_cols, "stratum", finish_time)
        return (
            add_running_totals(
                with_finish_time, [], ["finish_time", "stratum"], ["size"]
            )
            .filter(col("running_size") - size / 2 <= self.budget)
            .select(*passthrough_cols, (col("running_size") - size).alias("offset"))
        )

    def _targets(self) -> DataFrame:
        """Compute each source's target size as if documents could be split.

        Sources are exhausted in order of capacity divided by weight. For each source, assuming that
        all earlier ones are exhausted gives a lower bound on the final virtual time. The largest
        of these bounds is the actual value.
        """
        capacity = col("source_size") * self._max_epochs
        weighted = self._sources.rows.filter(col("weight").isNotNull()).withColumns(
            {"capacity": capacity, "dry_time": capacity / col("weight")}
        )
        totals = add_running_totals(
            weighted, [], ["dry_time", "stratum"], ["capacity", "weight"]
        )
        remaining_budget = self.budget - (col("running_capacity") - col("capacity"))
        remaining_weight = col("total_weight") - col("running_weight") + col("weight")
        end_time = (
            totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
        )
        target = least(capacity.cast("double"), zeroifnull("weight") * end_time)
        return self._sources.rows.select(
            "stratum", "source_size", target.alias("target")
        )
