"""Mix sources to target weights with Sainte-Laguë apportionment, using only built-in Spark functions.

Each source's documents are shuffled with a seed, concatenated and split into blocks of equal word count. Blocks are
the seats in the apportionment: a source with k blocks allocated has the quotient ``weight / (2k + 1)``, and the next
block goes to the highest quotient. Every contiguous range of the resulting sequence is proportional, so each shard
gets integer quotas that follow the weights of the sources not yet exhausted. Seeded sampling then fills the quotas.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelrisk.operators.ordering import running_totals, with_position
from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Reduce the block size until an average source has this many, limiting rounding error to about 0.1% of its target.
_MIN_BLOCKS_PER_SOURCE = 1000
_BIDS_PER_ROW = 4096


def cyclic_weights(*weights: float) -> Weights:
    """Assign the weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = lit([float(value) for value in weights])[
            (col("position") - 1) % len(weights)
        ]
        return with_position(sources, [asc_nulls_last("source")]).select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Sources with weight 0 are excluded from the mix."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(value) for value in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(float(default)))
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix of sources.

    Attributes:
        quotas: The number of ``blocks`` per ``shard`` and ``source``.
        pieces: Spans to read: ``shard``, ``source``, ``doc_id``, ``epoch``, ``first_word`` (0-based) and ``words``.
        documents: One row per input row, with ``doc_id``, ``size``, ``source_size``, the source's ``target``,
            ``taken`` (words sampled, including repeats) and ``source``.
    """

    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each input row as many times as the plan samples it, rounded to whole documents."""
        repeats = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int")
        plan = self.documents.groupBy(_document_key().alias("key")).agg(
            repeats.alias("times"), count("*").alias("rows")
        )
        keyed_docs = docs.select(_document_key().alias("key"), struct("*").alias("row"))
        sampled_docs = join_lookup(
            keyed_docs,
            materialise(plan.filter(col("times") > 0)),
            ["key"],
            frequency="rows",
        )
        return sampled_docs.select("row", explode(sequence(lit(1), "times"))).select(
            "row.*"
        )


def _document_key() -> Column:
    # Null struct fields compare equal, which makes this join key null-safe.
    return struct("source", "doc_id")


@dataclass(frozen=True)
class SourceMixer:
    """Plans a mix of rows with ``doc_id``, ``source`` and ``text``; other columns are ignored.

    A total of ``budget`` times the input word count is allocated by weight. Each source is capped at ``max_epochs``
    times its size, and any shortfall is redistributed to the others. Null is treated as its own source. Texts are
    counted in full regardless of length; null or empty texts have size 0 and are never sampled. Rows with duplicate or
    null ids are separate documents. The seed breaks quotient ties deterministically. Empty input gives an empty plan.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    max_block_words: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0

    def plan(self, docs: DataFrame) -> MixPlan:
        word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        doc_sizes = materialise(
            docs.select(
                "doc_id", struct("source").alias("origin"), word_count.alias("size")
            )
        )
        sources = self._targets(doc_sizes)
        mean_target = (
            sources.filter(col("target") > 0).agg(avg("target")).first()[0] or 0
        )
        block_size = int(
            min(max(mean_target / _MIN_BLOCKS_PER_SOURCE, 1), self.max_block_words)
        )
        sources = sources.withColumn(
            "source_blocks", expr(f"(source_size + {block_size - 1}) div {block_size}")
        )

        quotas = materialise(self._apportion(sources, block_size))
        sort_keys = [xxhash64(lit(self.seed), "doc_id"), "doc_id", "size"]
        doc_offsets = running_totals(
            doc_sizes, sort_keys, {"end": col("size"), "row": lit(1)}, ["origin"]
        )
        spans = _cut(doc_offsets, self._select(quotas), block_size)
        sampled_counts = spans.groupBy("origin", "row", "doc_id", "size").agg(
            F.sum("words").alias("taken")
        )
        documents = join_lookup(
            sampled_counts, sources, ["origin"], frequency="source_rows"
        )
        return MixPlan(
            quotas.select("shard", "origin.source", "blocks"),
            spans.filter("words > 0").select(
                "shard", "origin.source", "doc_id", "epoch", "first_word", "words"
            ),
            documents.select(
                "doc_id", "size", "source_size", "target", "taken", "origin.source"
            ),
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute target word counts by weighted water-filling of the budget, capping each source at its capacity."""
        source_sizes = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("source_rows")
        )
        sources = materialise(
            self.weights(source_sizes.withColumn("source", col("origin.source"))).drop(
                "source"
            )
        )
        word_budget = self.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        capacity = col("source_size") * self.max_epochs
        weight = col("weight")
        # Sort in order of exhaustion. Each exhausted prefix implies a level (words per unit weight); the maximum is correct.
        sum_columns = {"given": capacity, "used": weight}
        cumulative = running_totals(
            sources.filter(weight > 0), [capacity / weight, "origin"], sum_columns
        )
        implied_level = (word_budget - col("given") + capacity) / (
            col("used_total") - col("used") + weight
        )
        level = cumulative.agg(F.max(implied_level)).first()[0] or 0.0
        return sources.withColumn(
            "target", least(capacity.cast("double"), weight * level)
        )

    def _apportion(self, sources: DataFrame, block_size: int) -> DataFrame:
        """Return the quota (``blocks``) per shard and source, and the count allocated to earlier shards (``held``)."""
        capacity = col("source_blocks") * self.max_epochs
        is_exhausted = col("target") >= col("source_size") * self.max_epochs
        total_blocks = round(
            sources.agg(
                F.sum(
                    when(is_exhausted, capacity).otherwise(col("target") / block_size)
                )
            ).first()[0]
            or 0
        )
        # Explode in two stages to spread a large source's quotients across many tasks.
        quotients = (
            sources.filter(col("target") > 0)
            .withColumn(
                "held", explode(sequence(lit(0), capacity - 1, lit(_BIDS_PER_ROW)))
            )
            .repartition("origin", "held")
            .withColumn(
                "held",
                explode(
                    sequence("held", least(col("held") + _BIDS_PER_ROW, capacity) - 1)
                ),
            )
            .select(
                "origin",
                "source_blocks",
                "held",
                (col("weight") / (2 * col("held") + 1)).alias("quotient"),
            )
        )
        ranked = with_position(
            quotients,
            [desc("quotient"), xxhash64(lit(self.seed), "origin", "held"), "origin"],
        )
        return (
            ranked.filter(col("position") <= total_blocks)
            .groupBy(
                expr(f"(position - 1) div {self.blocks_per_shard}").alias("shard"),
                "origin",
                "source_blocks",
            )
            .agg(count("*").alias("blocks"), F.min("held").alias("held"))
        )

    def _select(self, quotas: DataFrame) -> DataFrame:
        """Select blocks to fill the quotas. Each epoch cycles through a source's shuffled blocks from a seeded offset.

        No block repeats until all have been selected, and a partial epoch truncates at most two documents.
        """
        allocations = quotas.withColumn(
            "held", explode(sequence("held", col("held") + col("blocks") - 1))
        )
        allocations = allocations.withColumn("epoch", expr("held div source_blocks"))
        start = pmod(xxhash64(lit(self.seed), "origin", "epoch"), "source_blocks")
        return allocations.select(
            "shard",
            "origin",
            "epoch",
            pmod(start + col("held"), "source_blocks").alias("block"),
        )


def _cut(
    doc_offsets: DataFrame, selected_blocks: DataFrame, block_size: int
) -> DataFrame:
    """Split documents into one span per overlapping block selection. ``words`` is 0 for unselected blocks."""
    block_ids = expr(
        f"sequence((end - size) div {block_size}, greatest(end - size, end - 1) div {block_size})"
    )
    doc_start = col("end") - col("size")
    block_start = col("block") * block_size
    span_start = greatest(doc_start, block_start)
    span_end = least(col("end"), block_start + block_size)
    word_count = when(col("shard").isNull(), 0).otherwise(span_end - span_start)
    spans = doc_offsets.withColumn("block", explode(block_ids)).join(
        selected_blocks.hint("merge"), ["origin", "block"], "left"
    )
    return spans.withColumns(
        {"first_word": span_start - doc_start, "words": word_count}
    )
