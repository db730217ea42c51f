"""Mix sources to target weights using proportionate-fair (Pfair) scheduling and built-in Spark functions.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block k (zero-based) of a source
with weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot is assigned the
released block with the earliest deadline. No deadline is ever missed, so after any number of slots every source is
less than one block from its target share.

When weights are integer quotas of a period, the schedule repeats every period. It is computed for one period, and each
block's slot is derived arithmetically. No source is ever sorted in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwatch.llm.columns import bind_once, pack_passthrough_columns
from martwatch.operators.execution import materialize

# Maximum weight resolution; finer weights are rounded. This bounds the period, whose schedule is broadcast.
MAX_WEIGHT_PARTS = 10_000
# Sources with fewer parts are pooled, because rounding could drop over 1% of their data.
MIN_OWN_PARTS = 100
SLICES_PER_EPOCH = 4096
# Appending copies the array, so a period is scheduled in batches of this many slots.
_RUN_SLOTS = 128

Weights = Mapping[str | None, float]


def _document_size(size: Column | None) -> Column:
    return F.greatest(
        (F.length("text") if size is None else size).cast("bigint"), F.lit(0)
    ).alias("size")


def compute_damped_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | None = None
) -> dict[str | None, float]:
    """Compute weights, out of MAX_WEIGHT_PARTS, that downweight large sources and that every source can satisfy.

    Sources up to the mean size are undamped; a source of x times the mean counts as x ** exponent times the mean.
    Per-source weights are rounded down, which drops less than 1% of an undamped source.

    The key None pools the null source, sources under one part, and undamped sources under MIN_OWN_PARTS. Its weight
    isn't rounded, so the pool is fully included unless it contains a damped source. In that case all members share
    the loss, and a small source keeps its own weight if it loses less to rounding.
    """
    sizes = (
        docs.select("source", _document_size(size))
        .filter("size > 0")
        .groupBy("source")
        .agg(F.sum("size").alias("size"))
    )
    sizes = materialize(sizes)
    mean = F.lit(sizes.agg(F.avg("size")).first()[0])
    damped = F.least("size", mean * F.pow(F.col("size") / mean, exponent))
    parts = MAX_WEIGHT_PARTS * damped / F.lit(sizes.agg(F.sum(damped)).first()[0])
    must_pool = F.isnull("source") | (parts < 1)
    pool_rate = F.lit(
        sizes.filter(must_pool).agg(F.sum(damped) / F.sum("size")).first()[0] or 1.0
    )
    is_small = (parts < MIN_OWN_PARTS) & (damped / F.col("size") > 1 - 1e-9)
    is_pooled = must_pool | (is_small & (F.floor(parts) <= parts * pool_rate))
    weights = (
        sizes.groupBy(F.when(~is_pooled, F.col("source"))).agg(F.sum(parts)).collect()
    )
    # The last digits of a floating-point sum depend on row order.
    return {
        source: float(f"{weight:.10g}") if source is None else math.floor(weight + 1e-6)
        for source, weight in weights
    }


def _compute_slot_quotas(weights: Weights) -> dict[str | None, Fraction]:
    """Return each source's unrounded slot quota per period. Integer weights yield integer quotas."""
    max_weight = max(weights.values(), default=1)
    ratios = {
        source: Fraction(weight / max_weight).limit_denominator(MAX_WEIGHT_PARTS**2)
        for source, weight in weights.items()
    }
    total = sum(ratios.values())
    period = math.lcm(*((weight / total).denominator for weight in ratios.values()))
    has_integer_weights = all(
        weight % 1 == 0 for source, weight in weights.items() if source is not None
    )
    if has_integer_weights and (period > MAX_WEIGHT_PARTS or not all(ratios.values())):
        if scale := math.floor(MAX_WEIGHT_PARTS / sum(weights.values()) + 1e-9):
            return {
                source: Fraction(float(weight)) * scale
                for source, weight in weights.items()
            }
    return {
        source: weight / total * min(period, MAX_WEIGHT_PARTS)
        for source, weight in ratios.items()
    }


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def _scheduling_window(
    block: Column, quota: Column, period: int
) -> tuple[Column, Column]:
    """Return a block's release time and deadline."""
    return _integer_divide(block * period, quota), _integer_divide(
        (block + 1) * period + quota - 1, quota
    )


def _schedule_period(spark: SparkSession, quotas: Column, period: int) -> DataFrame:
    """Schedule one period by earliest deadline first.

    Returns each slot's position (`place`), its source index (`lane`) and its rank within that lane (`turn`).
    """
    empty_lanes = F.array().cast("array<bigint>")

    def build_state(served: Column, lanes: Column) -> Column:
        return F.struct(served, lanes).cast(
            "struct<served: array<bigint>, lanes: array<bigint>>"
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def compute_priority(block: Column, lane: Column) -> Column:
            release, deadline = _scheduling_window(block, quotas[lane], period)
            return F.when(release <= slot, deadline * MAX_WEIGHT_PARTS + lane)

        def assign_lane(lane: Column) -> Column:
            served = F.transform(
                state["served"], lambda count, i: count + (i == lane).cast("bigint")
            )
            return build_state(served, F.concat(state["lanes"], F.array(lane)))

        return bind_once(
            F.array_min(F.transform(state["served"], compute_priority))
            % MAX_WEIGHT_PARTS,
            assign_lane,
        )

    def schedule_batch(state: Column, first_slot: Column) -> Column:
        batch = F.aggregate(
            F.sequence(first_slot, first_slot + _RUN_SLOTS - 1),
            build_state(state["served"], empty_lanes),
            schedule_slot,
        )
        return bind_once(
            batch,
            lambda result: build_state(
                result["served"], F.concat(state["lanes"], result["lanes"])
            ),
        )

    initial_state = build_state(F.array_repeat(F.lit(0), F.size(quotas)), empty_lanes)
    lanes = F.aggregate(
        F.sequence(F.lit(0), F.lit(period), F.lit(_RUN_SLOTS)),
        initial_state,
        schedule_batch,
    )["lanes"]
    slots = spark.range(0, 1, 1, 1).select(
        F.posexplode_outer(lanes).alias("place", "lane")
    )
    rank_in_lane = F.row_number().over(Window.partitionBy("lane").orderBy("place")) - 1
    return slots.filter(F.col("place") < period).withColumn("turn", rank_in_lane)


class Mixture:
    """A document mixture in which each `source` is represented in proportion to `weights`, measured by `size`.

    The key None pools the null source and all sources without an explicit weight. Without that key they are excluded,
    as are zero-weight sources and zero-size documents. `size` defaults to the text length but can be any column, such
    as a token count, or the constant 1 to mix by document count. The mixture ends when the first source is exhausted,
    so it is empty or very short if a weighted source has no documents.
    Only the None pool's quota is rounded up rather than to the nearest slot. If that exhausts it early, its slots stay
    empty and the mixture continues; a pool block released within the mixture is selected even if its slot is past the
    end. Use `epochs` to upsample a small source; its documents are reshuffled in each epoch.
    Duplicate rows count as separate documents. Deadline ties are broken by source name in ascending order.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        block_size: int = 8192,
        size: Column | None = None,
        epochs: Mapping[str | None, int] | None = None,
        seed: int = 0,
    ) -> None:
        if (
            block_size < 1
            or len(weights) > MAX_WEIGHT_PARTS
            or not all(0 <= weight < math.inf for weight in weights.values())
        ):
            raise ValueError(
                f"a mix needs a positive block size and up to {MAX_WEIGHT_PARTS} finite weights, none negative"
            )
        sources = sorted(
            filter(weights.get, weights), key=lambda source: (source is None, source)
        )
        raw_quotas = _compute_slot_quotas(
            {source: weights[source] for source in sources}
        )
        quotas = [
            max(math.ceil(slots) if source is None else round(slots), 1)
            for source, slots in raw_quotas.items()
        ]
        self._pool_due = F.lit(float(raw_quotas.get(None, 0)))
        self._rounded_up = (F.col("lane") == len(sources) - 1) & F.lit(
            None in raw_quotas and raw_quotas[None] < quotas[-1]
        )
        self._docs = docs
        self._block_size = F.lit(block_size)
        self._period = sum(quotas)
        self._quotas = F.lit(quotas).cast("array<bigint>")
        self._quota = F.get(self._quotas, "lane")
        self._places = materialize(
            _schedule_period(docs.sparkSession, self._quotas, self._period)
        )

        # A lane is a source's index among those with a positive weight; -1 marks excluded sources.
        listed_sources = F.lit(
            [*sources, *(source for source in weights if not weights[source])]
        ).cast("array<string>")
        source_index = F.coalesce(
            F.nullif(F.array_position(listed_sources, F.col("source")), F.lit(0)) - 1,
            F.lit(sources.index(None) if None in sources else -1),
        )
        lane = (
            F.when(source_index < len(sources), source_index).otherwise(-1).cast("int")
        )
        lane_epochs = F.lit([(epochs or {}).get(source, 1) for source in sources]).cast(
            "array<int>"
        )

        def build_shuffle_key(epoch: Column) -> Column:
            doc_hash = F.xxhash64(F.lit(seed), epoch, "doc_id")
            slice_id = epoch * SLICES_PER_EPOCH + F.pmod(doc_hash, SLICES_PER_EPOCH)
            return F.struct(slice_id.alias("slice"), doc_hash.alias("draw"))

        epoch_ids = F.sequence(F.lit(1), F.greatest(F.get(lane_epochs, lane), F.lit(1)))
        self._keys = [
            lane.alias("lane"),
            F.inline_outer(F.transform(epoch_ids, build_shuffle_key)),
            _document_size(size),
        ]
        self._slices = materialize(
            docs.select(*self._keys)
            .groupBy("lane", "slice")
            .agg(F.sum("size").alias("size"))
        )
        self.length = self._supported_length()

    def _with_slot(self, blocks: DataFrame) -> DataFrame:
        keyed_blocks = blocks.withColumn("turn", F.col("block") % self._quota)
        slot = _integer_divide(F.col("block"), self._quota) * self._period + F.col(
            "place"
        )
        return keyed_blocks.join(
            F.broadcast(self._places), ["lane", "turn"], "left"
        ).withColumn("slot", slot)

    def _supported_length(self) -> int:
        """Return the number of slots until a source's target share exceeds its size.

        The result is raised to at least one slot per source, then capped at the first slot whose block is missing.
        """
        all_lanes = self._places.select(
            F.col("lane").cast("int"), F.lit(0).alias("size")
        )
        lane_sizes = (
            self._slices.select("lane", "size")
            .union(all_lanes)
            .groupBy("lane")
            .agg(F.sum("size").alias("size"))
        )
        missing_blocks = lane_sizes.withColumn(
            "block",
            _integer_divide(F.col("size") + self._block_size - 1, self._block_size),
        )
        quota = F.when(self._rounded_up, self._pool_due).otherwise(self._quota)
        supported_slots = F.min(
            F.ceil(F.try_divide(F.col("size") / self._block_size * self._period, quota))
        )
        first_missing_slot = F.min(
            F.when(~self._rounded_up | (F.col("size") == 0), F.col("slot"))
        )
        length = F.least(
            F.greatest(supported_slots, F.count("slot")), first_missing_slot
        )
        return self._with_slot(missing_blocks).agg(length).first()[0]

    def _selected(self) -> Column:
        release, _ = _scheduling_window(F.col("block"), self._quota, self._period)
        return F.when(self._rounded_up, release).otherwise(F.col("slot")) < self.length

    def _laid_out(self, row: Column) -> DataFrame:
        """Compute each document's `offset` in its source as a two-level prefix sum, across and within slices."""

        def sum_preceding_sizes(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> Column:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            return F.sum("size").over(window) - F.col("size")

        slice_starts = self._slices.select(
            "lane",
            "slice",
            sum_preceding_sizes(["lane"], ["slice"]).alias("slice_start"),
        )
        offset = F.col("slice_start") + sum_preceding_sizes(
            ["lane", "slice"], ["draw", "size"]
        )
        keyed_docs = self._docs.select(row, *self._keys).join(
            slice_starts, ["lane", "slice"]
        )
        return keyed_docs.withColumn(
            "offset", F.when(F.expr("lane >= 0 AND size > 0"), offset)
        )

    def schedule(self) -> DataFrame:
        """Return one row per document and block it overlaps, telling a data loader what to read at each `slot`.

        `start` and `end` delimit the part of the document in the `block`. `target_weight` is the rounded share of its
        `source`, `release` and `deadline` are the block's scheduling window, and `selected` indicates whether the slot
        is within the mixture. An excluded document has a single unselected row with null scheduling fields.
        """
        offset, size = F.col("offset"), F.col("size")
        blocks = F.sequence(
            _integer_divide(offset, self._block_size),
            _integer_divide(offset + size - 1, self._block_size),
        )
        segments = self._laid_out(F.struct("doc_id", "source").alias("row")).withColumn(
            "block", F.explode_outer(blocks)
        )
        start = F.col("block") * self._block_size - offset
        release, deadline = _scheduling_window(
            F.col("block"), self._quota, self._period
        )
        return self._with_slot(segments).select(
            "row.*",
            F.when(start < 0, 0).otherwise(start).alias("start"),
            F.when(start + self._block_size > size, size)
            .otherwise(start + self._block_size)
            .alias("end"),
            "block",
            F.try_divide(self._quota, F.lit(self._period)).alias("target_weight"),
            release.alias("release"),
            deadline.alias("deadline"),
            "slot",
            F.coalesce(self._selected(), F.lit(False)).alias("selected"),
        )

    def documents(self) -> DataFrame:
        """Return the full documents that start within the mixture, in schedule order, with all their columns."""
        docs_with_offsets = self._laid_out(pack_passthrough_columns(self._docs))
        scheduled_docs = self._with_slot(
            docs_with_offsets.withColumn(
                "block", _integer_divide(F.col("offset"), self._block_size)
            )
        )
        return (
            scheduled_docs.filter(self._selected())
            .orderBy("slot", "offset")
            .select("row.*")
        )
