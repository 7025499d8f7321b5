"""Mix sources to target weights in fixed-size word blocks, using only DataFrame operations.

The words of each source are concatenated and split into equal-length blocks. Each output shard
samples how many of its slots go to each source. A source's slots, numbered across all shards, are
mapped to its blocks by a pseudorandom permutation that changes every epoch, then joined on block
index.

No partition key can separate duplicate rows, so they are counted map-side and assigned offsets as
a single row, then split into *runs* that each fit in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille.functions.expressions import quoted
from quadrille.llm.frames import checkpoint_and_free_shuffle
from quadrille.llm.texts import WORD_PATTERN
from quadrille.plans.limits import Limits, task_count_for_rows
from quadrille.plans.skew import lookup_join
from quadrille.plans.stages import evaluate_once

_RUN_KEYS = ["row", "run"]
_SHUFFLE_ROUNDS = 48
_WORD_AND_SPACE = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``origin`` wraps ``source`` in a struct to make it a null-safe join key."""

    docs: DataFrame

    sources: DataFrame
    """``origin``, ``weight``, ``source_size`` and ``target`` of every source."""

    layout: DataFrame
    """``origin``, ``row``, ``run``, ``size`` and the ``offset`` of every document in its source."""

    piles: DataFrame
    """Each skewed ``row`` key whose duplicates span multiple runs, with its ``last_run``."""

    slots: DataFrame
    """``shard``, ``slot``, ``origin``, ``epoch``, ``block`` and its ``length`` for every slot."""

    block_words: int

    def taken(self) -> DataFrame:
        """Return the number of words ``taken`` from each row.

        Also includes ``doc_id``, ``size``, ``source_size``, ``target`` and ``source``.
        """
        words_taken = F.sum(F.col("end") - F.col("start")).alias("taken")
        doc_keys = ["origin", "offset", "size", "run"]
        totals = self._pieces().groupBy(doc_keys).agg(words_taken)
        doc_counts = self.layout.join(totals, doc_keys, "left").fillna(0, "taken")
        enriched = lookup_join(doc_counts, self.sources, ["origin"])
        return enriched.select(
            "row.doc_id", "size", "source_size", "target", "taken", "origin.*"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per block.

        Columns are ``shard``, ``slot``, ``source``, ``epoch``, ``doc_ids`` and ``words``.
        """
        spans = F.collect_list(
            F.struct("shard", "slot", "epoch", "offset", "start", "end")
        )
        doc_spans = self._pieces().groupBy(_RUN_KEYS).agg(spans.alias("pieces"))
        doc_spans = self._with_content(doc_spans, F.col("text").cast("string"))
        span_words_sql = "slice(words, int(p.start + 1), int(p.end - p.start))"
        slices_sql = (
            f"transform(pieces, p -> named_struct('p', p, 'w', {span_words_sql}))"
        )
        sorted_parts = F.expr(
            "sort_array(collect_list(struct(offset, doc_id, w))) AS parts"
        )
        return (
            evaluate_once(
                doc_spans, words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
            )
            .selectExpr("row.doc_id", "row.source", f"{slices_sql} AS pieces")
            .selectExpr("doc_id", "source", "inline(pieces)")
            .select("doc_id", "source", "p.*", "w")
            .groupBy("shard", "slot", "source", "epoch")
            .agg(sorted_parts)
            .withColumns(
                {"doc_ids": F.col("parts.doc_id"), "words": F.flatten("parts.w")}
            )
            .drop("parts")
        )

    def documents(self, place: str | None = None) -> DataFrame:
        """Return the mix with the input's columns, one row per sampled document and epoch.

        If an epoch samples only part of a document, ``text`` is trimmed to the sampled words. If
        ``place`` is given, a sort key column of that name is added, which orders rows by the shard
        and slot of their first words.
        """
        spans = F.expr("sort_array(collect_list(struct(start, end))) AS spans")
        doc_epochs = self._pieces().groupBy(*_RUN_KEYS, "offset", "size", "epoch")
        first_slot = F.expr("min_by(struct(shard, slot, offset), start) AS place")
        doc_epochs = doc_epochs.agg(
            spans, F.expr("sum(end - start) = size AS is_whole"), first_slot
        )
        joined = self._with_content(doc_epochs, F.struct("*").alias("doc"))
        text = F.col("doc.text").cast("string")
        words = F.when(
            ~F.col("is_whole"), F.regexp_extract_all(text, F.lit(_WORD_AND_SPACE), 0)
        )
        slices_sql = "flatten(transform(spans, s -> slice(words, int(s.start + 1), int(s.end - s.start))))"
        sampled_text = F.when(F.col("is_whole"), text).otherwise(
            F.array_join(F.expr(slices_sql), "")
        )
        columns = (
            (
                sampled_text if name.lower() == "text" else F.col(f"doc.{quoted(name)}")
            ).alias(name)
            for name in self.docs.columns
            if name != place
        )
        sort_columns = [F.col("place").alias(place)] if place else []
        return evaluate_once(joined, words=words).select(*columns, *sort_columns)

    def _with_content(self, df: DataFrame, content: Column) -> DataFrame:
        """Join each row's ``content`` to ``df``, shuffling the content once.

        Skewed keys are deduplicated first, then replicated and joined per run.
        """
        content_df = self.docs.select(_row_key(), content)
        join_keys = ["row"]
        if not self.piles.isEmpty():
            flagged = lookup_join(content_df, self.piles, join_keys, "left")
            skewed = flagged.where("last_run IS NOT NULL").dropDuplicates(join_keys)
            combined = flagged.where("last_run IS NULL").unionByName(skewed)
            runs = F.explode(F.expr("sequence(0L, coalesce(last_run, 0L))"))
            content_df = combined.withColumn("run", runs).drop("last_run")
            join_keys = _RUN_KEYS
        return (
            content_df.repartition(*join_keys)
            .dropDuplicates(join_keys)
            .join(df, join_keys)
        )

    def _pieces(self) -> DataFrame:
        """Return the word range ``[start, end)`` of each document overlapping each slot's block."""
        block_words = self.block_words
        block_range = F.expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
        block_start = F.col("block") * block_words - F.col("offset")
        return (
            self.layout.where("size > 0")
            .withColumn("block", F.explode(block_range))
            .join(self.slots, ["origin", "block"])
            .withColumn("start", F.greatest(block_start, F.lit(0)))
            .withColumn("end", F.least(block_start + F.col("length"), "size"))
            .where("start < end")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 512,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the total word count of ``docs``, allocated by ``source``.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence is assigned round-robin
    to the sources in code point order. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed among the others by weight. Each source meets its target to the
    nearest word, and the mix is deterministic for a given ``seed``.

    Words are delimited by ASCII whitespace. Null or empty texts have no words and are never
    sampled, and long texts span multiple blocks. A null source is a separate source that sorts
    last. Duplicate rows and rows with a null id are treated as ordinary documents, and other
    columns do not affect the mix. Empty input produces an empty mix.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        min(weight_values, default=-1) < 0
        or budget < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and budget must not be negative, and sizes must be positive"
        )
    word_count = F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    doc_sizes = docs.select(
        _row_key(), F.coalesce(word_count, F.lit(0)).cast("long").alias("size")
    )
    doc_sizes = checkpoint_and_free_shuffle(
        doc_sizes.groupBy("row", "size").agg(F.count("*").alias("copies"))
    )
    doc_sizes = doc_sizes.withColumns(
        {"origin": F.struct("row.source"), "words": F.expr("size * copies")}
    )
    sources = _compute_source_targets(
        checkpoint_and_free_shuffle(_weighted_sources(doc_sizes, weights)),
        budget,
        max_epochs,
    )
    quotas = checkpoint_and_free_shuffle(_compute_quotas(sources, block_words))
    slots = _assign_blocks(
        _assign_slots_to_sources(quotas, shard_blocks, seed), block_words, seed
    )
    layout = checkpoint_and_free_shuffle(_assign_offsets(doc_sizes, seed))
    skewed_keys = checkpoint_and_free_shuffle(
        layout.where("run > 0").groupBy("row").agg(F.max("run").alias("last_run"))
    )
    return Mix(
        docs,
        sources.drop("lot"),
        layout,
        skewed_keys,
        checkpoint_and_free_shuffle(slots),
        block_words,
    )


def _row_key() -> Column:
    """Build the deduplication key: a struct of ``doc_id``, ``source`` and a hash of ``text``."""
    source, text = (F.col(name).cast("string") for name in ("source", "text"))
    return F.struct(
        "doc_id", source.alias("source"), F.xxhash64(text).alias("text")
    ).alias("row")


def _sum_preceding(column: str, window: Window) -> Column:
    """Sum a column over the preceding rows of a window, excluding the current row."""
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _with_range_buckets(
    checkpointed_df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Range-partition rows into task-sized buckets and add the ordered bucket id as ``lot``."""
    partitioned = checkpointed_df.repartitionByRange(
        task_count_for_rows(checkpointed_df.sparkSession, checkpointed_df.count()),
        *order_by,
    )
    return checkpoint_and_free_shuffle(
        partitioned.withColumn("lot", F.spark_partition_id())
    )


def _with_prefix_sums(
    df: DataFrame,
    group_keys: list[str],
    order_by: list[Column | str],
    **sum_columns: str,
) -> DataFrame:
    """Add exclusive prefix sums within each group, scaling to groups of any size.

    ``df`` must have a ``lot`` bucket id that increases with the sort order. A running sum within
    each bucket is added to a running sum over the bucket totals.
    """
    bucket_keys = [*group_keys, "lot"]
    group_window = Window.partitionBy(*group_keys).orderBy("lot")
    bucket_window = Window.partitionBy(*bucket_keys)
    totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    bucket_offsets = totals.select(
        *bucket_keys,
        *(_sum_preceding(name, group_window).alias(name) for name in sum_columns),
    )
    return df.join(bucket_offsets, bucket_keys).withColumns(
        {
            name: F.col(name) + _sum_preceding(column, bucket_window.orderBy(*order_by))
            for name, column in sum_columns.items()
        }
    )


def _weighted_sources(doc_sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    """Return ``origin``, ``source_size`` and ``weight`` per source, range-bucketed by name."""
    sources = checkpoint_and_free_shuffle(
        doc_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
    )
    sources = _with_range_buckets(sources, _source_name_order())
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("origin.source").eqNullSafe(s), w) for s, w in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0))
    else:
        with_ones = sources.withColumn("one", F.lit(1))
        sources = _with_prefix_sums(with_ones, [], [_source_name_order()], turn="one")
        weight = F.lit(list(weights))[(F.col("turn") % len(weights)).cast("int")]
    return sources.select(
        "origin", "lot", "source_size", weight.cast("double").alias("weight")
    )


def _source_name_order() -> Column:
    return F.asc_nulls_last("origin.source")


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count by weighted water-filling, up to its cap.

    With sources ordered by when they reach their caps, each gives a candidate level (words per
    unit weight) that assumes exactly the preceding sources are capped. A wrong assumption
    underestimates the level, so the maximum candidate is the correct one.
    """
    size_exprs = "sum(source_size)", "sum(source_size) FILTER (WHERE weight > 0)"
    total_words, eligible_words = (
        total or 0 for total in sources.selectExpr(*size_exprs).first()
    )
    cap = (max_epochs * F.col("source_size")).cast("double")
    cap_ratio_desc = [F.desc(F.col("cap") / F.col("weight")), "origin"]
    weighted = _with_range_buckets(
        sources.where("weight > 0").withColumn("cap", cap), *cap_ratio_desc
    )
    weighted = _with_prefix_sums(
        weighted, [], cap_ratio_desc, later_caps="cap", later_weights="weight"
    )
    remaining_budget = budget * total_words - (
        max_epochs * eligible_words - F.expr("cap + later_caps")
    )
    words_per_weight = (
        weighted.agg(
            F.max(remaining_budget / F.expr("weight + later_weights"))
        ).first()[0]
        or 0
    )
    return sources.withColumn(
        "target", F.least(cap, words_per_weight * F.col("weight"))
    )


def _assign_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Assign each document a word ``offset`` within its source, in pseudorandom order.

    The ``copies`` of a row are contiguous, and are split so that each ``run`` fits in one task.
    """
    spark = doc_sizes.sparkSession
    task_rows = Limits.of(spark).task_rows
    num_docs = doc_sizes.agg(F.sum("copies")).first()[0] or 0
    min_tasks = num_docs // task_rows
    # Buckets are ranges of the sort hash, so the bucket count does not affect row order.
    bucket_bits = (
        max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
        + 2
    )
    hashed = doc_sizes.withColumn("place", F.xxhash64("row", F.lit(seed)))
    hashed = hashed.withColumn("lot", F.shiftright("place", 64 - bucket_bits))
    copy_indices = F.expr(
        "sequence(run * per_run, least((run + 1) * per_run, copies) - 1)"
    )
    return (
        _with_prefix_sums(hashed, ["origin"], ["place", "row"], first="words")
        .withColumn(
            "per_run", F.expr(f"greatest({task_rows} DIV greatest(size, 1), 1)")
        )
        .withColumn("run", F.explode(F.expr("sequence(0L, (copies - 1) DIV per_run)")))
        .repartition(task_count_for_rows(spark, num_docs), *_RUN_KEYS)
        .withColumn("copy", F.explode(copy_indices))
        .selectExpr("origin", *_RUN_KEYS, "size", "first + copy * size AS offset")
    )


def _compute_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Compute the slot ``quota`` for each source's target ``words``, and its sampling interval."""
    remainder_blocks_sql = (
        f"(words % source_size + {block_words - 1}) DIV {block_words}"
    )
    quotas = (
        sources.selectExpr(
            "origin", "lot", "source_size", "bigint(round(target)) AS words"
        )
        .where("words > 0")
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) DIV {block_words}")
        )
        .withColumn(
            "quota", F.expr(f"words DIV source_size * blocks + {remainder_blocks_sql}")
        )
    )
    return _with_prefix_sums(quotas, [], [_source_name_order()], first_ticket="quota")


def _assign_slots_to_sources(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per slot, with its ``shard``, source and index in that source (``turn``).

    Each slot samples its source independently via a random ``ticket``, so per-shard counts are
    multinomial. Samples over a source's quota are discarded, and trailing shards make up the
    shortfall of the other sources.
    """
    num_slots, num_sources = quotas.selectExpr(
        "coalesce(sum(quota), 1)", "greatest(count(*), 1)"
    ).first()
    # Range-join samples to sources on equal-width bins, each small enough for one task.
    num_bins = max(num_sources, task_count_for_rows(quotas.sparkSession, num_slots))
    num_shards = -(-num_slots // shard_blocks)
    bin_width = -(-num_slots // num_bins)
    source_bins_sql = f"sequence(first_ticket DIV {bin_width}, (first_ticket + quota - 1) DIV {bin_width})"
    sampled_counts = (
        quotas.sparkSession.range(num_slots)
        .selectExpr(
            f"id DIV {shard_blocks} shard",
            f"pmod(xxhash64(id, {seed}), {num_slots}) ticket",
        )
        .withColumn("range", F.expr(f"ticket DIV {bin_width}"))
        .join(quotas.withColumn("range", F.explode(F.expr(source_bins_sql))), "range")
        .where("ticket - first_ticket BETWEEN 0 AND quota - 1")
        .groupBy("shard", *quotas.columns)
        .count()
    )
    trailing_counts = quotas.withColumns(
        {"shard": F.lit(num_shards), "count": F.col("quota")}
    )
    slot_ranges = (
        sampled_counts.unionByName(trailing_counts)
        .withColumn(
            "first",
            _sum_preceding("count", Window.partitionBy("origin").orderBy("shard")),
        )
        .withColumn("count", F.least("count", F.col("quota") - F.col("first")))
        .where("count > 0")
    )
    return (
        _with_prefix_sums(
            checkpoint_and_free_shuffle(slot_ranges),
            ["shard"],
            [_source_name_order()],
            ahead="count",
        )
        # Repartition first: there are few ranges, but each explodes into many slots.
        .repartition(
            task_count_for_rows(quotas.sparkSession, num_slots), "shard", "origin"
        )
        .withColumn("turn", F.explode(F.expr("sequence(first, first + count - 1)")))
        .withColumn(
            "shard", F.expr(f"shard + (ahead + turn - first) DIV {shard_blocks}")
        )
    )


def _assign_blocks(source_slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Map each per-source slot index (``turn``) to a block and a position within its shard.

    A source's trailing partial block comes last in every epoch, and its final slot is trimmed.
    """
    position = F.expr("turn % blocks")
    full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted = _permute_index(
        position, full_blocks, F.xxhash64("origin", "epoch", F.lit(seed))
    )
    epoch_words = F.expr("least(source_size, words - epoch * source_size)")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("origin", "turn", F.lit(seed)), "origin"
    )
    return source_slots.withColumn("epoch", F.expr("turn DIV blocks")).select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "origin",
        "epoch",
        F.when(position < full_blocks, permuted).otherwise(position).alias("block"),
        F.least(epoch_words - position * block_words, F.lit(block_words)).alias(
            "length"
        ),
    )


def _permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of ``[0, size)`` using swap-or-not (Hoang et al., 2012)."""

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, round_number) % size - current, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)
