"""Scores texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

A node is a *context*, the last few tokens before a position, and its parent drops the oldest of
them. A context is kept if it is frequent and its next-token distribution diverges from that of its
parent. Each token is scored using the longest context that is kept.

The tree grows with the corpus, so it is never materialized in full. The tokens of the training and
scored texts are shuffled once, as *steps* (a token with its context), into evenly sized range
partitions ordered by context. Each task builds the subtrees of its range and returns their
contribution to each text's score. Only the few contexts at range boundaries, such as the most
frequent words, are aggregated across tasks; see :mod:`quadrille.llm.subtrees`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.kernels.ragged import expand_ranges, counts_to_offsets
from quadrille.llm import arrays
from quadrille.llm.blocks import block_bytes
from quadrille.llm.frames import (
    release_memory,
    checkpoint_and_free_shuffle,
    total_text_bytes,
)
from quadrille.llm.subtrees import (
    NOTHING,
    RangeBoundaries,
    RootCounts,
    SharedContext,
    count_shared_contexts,
    grow_levels,
    find_locally_kept_contexts,
)
from quadrille.llm.token_blocks import (
    TokenBlocks,
    numbered,
    packed,
    token_blocks,
    unpacked,
)
from quadrille.plans.skew import broadcast_if_few_rows
from quadrille.plans.stages import Batches, ensure_parallelism

# Cost of one step, in equivalent bytes of text, used to size the range partitions.
_STEP_BYTES = 8
_SAMPLES_PER_RANGE = 100

_LONG = pa.int64()
_LONGS = pa.list_(pa.int64())
_DOUBLE = pa.float64()
_SHUFFLE_SCHEMA = pa.schema({"range": pa.int32(), "block": _LONG, "steps": pa.binary()})
# A shared context's next-token counts are aggregated in as many slices as ranges request them.
_COUNT_FIELDS = {"asker": pa.int32(), "name": _LONG, "tokens": _LONGS, "counts": _LONGS}
_COUNT_REQUEST_SCHEMA = pa.schema(_COUNT_FIELDS | {"slice": _LONG})
_COUNT_RESPONSE_SCHEMA = pa.schema(_COUNT_FIELDS | {"total": _LONG, "types": _LONG})
# A result row holds either a range's score contributions to one block, or its pruning statistics.
# A row with the ``name`` of a shared context applies only if that context is ultimately kept.
_CONTRIBUTION_FIELDS = {
    "sender": _LONG,
    "texts": pa.list_(pa.int32()),
    "weights": pa.list_(_DOUBLE),
}
_PRUNING_FIELDS = {
    "depth": _LONG,
    "tested": _LONG,
    "kept": _LONG,
    "lineage": _LONGS,
    "gain": _DOUBLE,
}
_RANGE_RESULT_SCHEMA = pa.schema(
    {"name": _LONG} | _CONTRIBUTION_FIELDS | _PRUNING_FIELDS
)
_SCORE_SCHEMA = """doc_id long, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


class LevelSize(NamedTuple):
    """How many contexts of one depth were frequent enough to be tested, and how many are kept."""

    tested: int
    kept: int


@dataclass(frozen=True)
class SuffixTreeModel:
    """A suffix tree over the training rows of ``texts``. The tree is rebuilt on each use."""

    texts: DataFrame
    max_depth: int
    min_count: int
    min_divergence: float

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score each document.

        Without ``docs``, the rows that the model was fitted on are scored, including held-out rows.
        This takes half the work of passing them in again.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
        ``score``. ``score`` is the log10 probability of the full, untruncated text, and
        ``base_score`` is the same under the root (unigram) model. ``n_known`` counts the tokens
        seen in training. A null or empty text is just the end token. Every row is scored regardless
        of its id, and an empty input gives an empty result. Other columns are ignored.
        """
        texts = self.texts
        if docs is not None:
            train_only = texts.where("trains").withColumn("is_wanted", F.lit(False))
            texts = train_only.union(_prepare_texts(docs, trains=F.lit(False)))
        block_size = block_bytes(texts.sparkSession, total_text_bytes(texts))
        with token_blocks(texts, block_size) as blocks:
            results = self._findings(blocks, block_size)
            num_partitions = blocks.tasks
            root = blocks.root
            contributions = self._judged(
                results, results.where("sender IS NOT NULL")
            ).where("holds")
            contributions = (
                contributions.select(*_CONTRIBUTION_FIELDS)
                .repartition(num_partitions, "sender")
                .groupBy("sender")
            )
            cogrouped = (
                blocks.rows.repartition(num_partitions, "block")
                .groupBy("block")
                .cogroup(contributions)
            )
            return checkpoint_and_free_shuffle(
                cogrouped.applyInArrow(
                    lambda left, right: _sum_document_scores(root, left, right),
                    _SCORE_SCHEMA,
                )
            )

    @cached_property
    def levels(self) -> list[LevelSize]:
        """The size of the tree at each depth, starting at depth 1."""
        texts = self.texts.where("trains")
        block_size = block_bytes(texts.sparkSession, total_text_bytes(texts))
        with token_blocks(texts, block_size) as blocks:
            results = self._findings(blocks, block_size)
        stats_by_depth = self._judged(
            results, results.where("depth IS NOT NULL")
        ).groupBy("depth")
        tested_expr = "sum(IF(name IS NULL, tested, 0)) + count(DISTINCT name)"
        kept_expr = (
            "sum(IF(name IS NULL, kept, 0)) + count(DISTINCT name) FILTER (WHERE holds)"
        )
        sizes = {
            row[0]: row[1:]
            for row in stats_by_depth.agg(
                F.expr(tested_expr), F.expr(kept_expr)
            ).collect()
        }
        return [
            LevelSize(*sizes.get(depth + 1, (0, 0))) for depth in range(self.max_depth)
        ]

    def _findings(self, blocks: TokenBlocks, size_in_bytes: int) -> DataFrame:
        encoder = _StepEncoder(self.max_depth)
        boundaries = encoder.borders(blocks.rows, max(size_in_bytes // _STEP_BYTES, 1))
        builder = _SubtreeBuilder(
            encoder, boundaries, blocks.root, self.min_count, self.min_divergence
        )
        shuffle_rows = blocks.rows.mapInArrow(
            builder.ship, from_arrow_schema(_SHUFFLE_SCHEMA)
        )
        ranges = shuffle_rows.repartitionById(len(boundaries) + 1, "range").groupBy(
            "range"
        )

        requests = ranges.applyInArrow(
            lambda group: builder.ask(group), from_arrow_schema(_COUNT_REQUEST_SCHEMA)
        )
        slices = requests.repartition(len(boundaries) + 1, "name", "slice").groupBy(
            "name", "slice"
        )
        responses = slices.applyInArrow(
            _aggregate_counts, from_arrow_schema(_COUNT_RESPONSE_SCHEMA)
        )
        responses = responses.repartitionById(len(boundaries) + 1, "asker").groupBy(
            "asker"
        )
        cogrouped = ranges.cogroup(responses)
        schema = from_arrow_schema(_RANGE_RESULT_SCHEMA)
        return checkpoint_and_free_shuffle(
            cogrouped.applyInArrow(
                lambda left, right: builder.finish(left, right), schema
            )
        )

    def _judged(self, results: DataFrame, df: DataFrame) -> DataFrame:
        """Add ``holds``, true for the rows that apply given the pruning statistics of all ranges."""
        is_kept = F.expr("sum(kept) > 0") | (F.sum("gain") >= self.min_divergence)
        shared_contexts = (
            results.where("lineage IS NOT NULL")
            .groupBy("lineage")
            .agg(is_kept.alias("holds"))
        )
        context_ids = shared_contexts.where("holds").selectExpr(
            "explode(lineage) AS name", "holds"
        )
        kept_ids = checkpoint_and_free_shuffle(context_ids.distinct())
        conditional_rows = df.where("name IS NOT NULL")
        flagged_rows = conditional_rows.join(
            broadcast_if_few_rows(kept_ids, kept_ids.count()), "name", "left"
        )
        return flagged_rows.unionByName(
            df.where("name IS NULL").withColumn("holds", F.lit(True))
        )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    *,
    min_count: int = 5,
    min_divergence: float = 0.02,
    held_out: Column | None = None,
) -> SuffixTreeModel:
    """Fit a model on ``docs``, tokenized into ASCII-lowercased words followed by an end token.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is tested.
    It is kept, with its ancestors, if the Kullback-Leibler divergence from its parent reaches
    ``min_divergence`` nats. The divergence is a leave-one-out estimate, because with a large
    vocabulary any two samples differ. Rows matching ``held_out`` are excluded from training.

    Null and empty texts count as one end token, long texts are not truncated, and rows are not
    deduplicated. A model fitted on no documents has only the unknown token, with probability 1.
    """
    trains = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    return SuffixTreeModel(
        _prepare_texts(docs, trains), max_depth, max(min_count, 2), min_divergence
    )


def _prepare_texts(docs: DataFrame, trains: Column) -> DataFrame:
    flag_columns = trains.alias("trains"), F.lit(True).alias("is_wanted")
    doc_columns = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return ensure_parallelism(docs.select(*doc_columns, *flag_columns))


class _StepEncoder(NamedTuple):
    """Encodes each block as a matrix with one column per step.

    The rows hold the context (most recent token first), the token itself, and finally
    ``2 * text_index + trains``.
    """

    depth: int

    def steps(self, block: dict) -> np.ndarray:
        """Build the step matrix of a block.

        The previous text's end token acts as the start token, and earlier context positions are
        padded with NOTHING.
        """
        (tokens,), lengths = unpacked(block["tokens"]), np.array(block["n_tokens"])
        steps = np.empty((self.depth + 2, len(tokens)), tokens.dtype)
        for lag, row in enumerate(steps[: self.depth], 1):
            row[:] = np.roll(tokens, lag)
            row[
                expand_ranges(
                    counts_to_offsets(lengths)[:-1], np.minimum(lengths, lag - 1)
                )[1]
            ] = NOTHING
        steps[-2] = tokens
        steps[-1] = (2 * np.arange(len(lengths)) + block["trains"]).repeat(lengths)
        return steps

    def sort_keys(self, block: dict, steps: np.ndarray) -> list[np.ndarray]:
        """Return sort keys, salted with a hash of the block id so equal steps can span ranges."""
        salt = int(arrays.splitmix64(np.array([block["block"]], np.uint64))[0]) >> 40
        return [*steps[:-1], np.broadcast_to(salt, steps.shape[1])]

    def borders(self, blocks: DataFrame, steps_per_range: int) -> RangeBoundaries:
        """Estimate range boundaries from a sample of steps. They affect only partition balance."""
        total_steps = (
            blocks.selectExpr("explode(n_tokens) AS n").agg(F.sum("n")).first()[0] or 0
        )
        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        num_ranges = max(math.ceil(total_steps / steps_per_range), parallelism)
        stride = max(total_steps // (num_ranges * _SAMPLES_PER_RANGE), 1)

        def sample_sort_keys(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                steps = self.steps(block)
                rng = np.random.default_rng(block["block"])
                indices = rng.integers(
                    steps.shape[1], size=rng.binomial(steps.shape[1], 1 / stride)
                )
                keys = np.column_stack(self.sort_keys(block, steps[:, indices]))
                yield pa.record_batch([pa.array(keys.tolist(), _LONGS)], ["step"])

        samples = numbered(
            checkpoint_and_free_shuffle(
                blocks.mapInArrow(sample_sort_keys, "step array<long>")
            ),
            "step",
            first=1,
        )
        spacing = max(math.ceil(total_steps / (num_ranges * stride)), 1)
        split_points = (
            samples.where(F.col("number") % spacing == 0)
            .select("step")
            .toArrow()["step"]
        )
        boundary_keys = (
            pc.list_flatten(split_points).to_numpy().reshape(-1, self.depth + 2)
        )
        return RangeBoundaries(np.unique(boundary_keys, axis=0).T, self.depth)


class _SubtreeBuilder(NamedTuple):
    """Executor-side logic to partition steps, request shared context counts and build subtrees."""

    stepper: _StepEncoder
    borders: RangeBoundaries
    root: RootCounts
    min_count: int
    min_divergence: float

    def ship(self, batches: Batches) -> Batches:
        for block in _iter_rows(batches):
            steps = self.stepper.steps(block)
            range_ids = self.borders.range_of(self.stepper.sort_keys(block, steps))
            # Order within a range does not matter, so use one that compresses well.
            order = arrays.stable_argsort(
                steps[0] * np.int64(len(self.borders) + 1) + range_ids
            )
            steps, range_ids = steps.take(order, axis=1), range_ids[order]
            starts = np.flatnonzero(arrays.changes(range_ids))
            payloads = [
                packed(steps[:, start:end])
                for start, end in pairwise([*starts, len(range_ids)])
            ]
            block_ids = [block["block"]] * len(payloads)
            yield pa.record_batch(
                [range_ids[starts], block_ids, payloads], _SHUFFLE_SCHEMA
            )
        release_memory()

    def ask(self, shuffle_rows: pa.Table) -> pa.Table:
        (steps, _), range_id = (
            _unpack_shuffled_steps(shuffle_rows),
            shuffle_rows["range"][0].as_py(),
        )
        requests = []
        for context_id, tokens, counts in count_shared_contexts(
            steps, steps[-1] & 1, self.borders, range_id
        ):
            num_slices = self.borders.span(context_id)
            order = arrays.stable_argsort(tokens % num_slices)
            list_columns = (
                arrays.to_list_array(tokens[order] % num_slices, num_slices, x[order])
                for x in (tokens, counts)
            )
            columns = [
                [range_id] * num_slices,
                [context_id] * num_slices,
                *list_columns,
                np.arange(num_slices),
            ]
            requests.append(pa.table(columns, _COUNT_REQUEST_SCHEMA))
        return pa.concat_tables([_COUNT_REQUEST_SCHEMA.empty_table(), *requests])

    def finish(self, shuffle_rows: pa.Table, responses: pa.Table) -> pa.Table:
        results = pa.Table.from_pylist(
            list(self._findings(shuffle_rows, responses)), _RANGE_RESULT_SCHEMA
        )
        release_memory()
        return results

    def _findings(self, shuffle_rows: pa.Table, responses: pa.Table) -> Iterator[dict]:
        (steps, offsets), block_ids = (
            _unpack_shuffled_steps(shuffle_rows),
            shuffle_rows["block"].to_pylist(),
        )

        def iter_contributions(
            step_indices: np.ndarray, weights: np.ndarray, context_id: int | None
        ) -> Iterator[dict]:
            for block_id, (start, end) in zip(
                block_ids, pairwise(np.searchsorted(step_indices, offsets))
            ):
                if start < end:
                    text_indices, inverse = arrays.distinct(
                        (steps[-1, step_indices[start:end]] >> 1).astype(np.int32)
                    )
                    contribution = (
                        block_id,
                        text_indices,
                        np.bincount(inverse, weights[start:end]),
                    )
                    yield dict(zip(_CONTRIBUTION_FIELDS, contribution), name=context_id)

        shared_contexts = list(
            self._shared(shuffle_rows["range"][0].as_py(), responses)
        )
        levels = list(
            grow_levels(
                steps[:-2],
                steps[-2],
                steps[-1] & 1,
                self.root,
                shared_contexts,
                self.min_count,
            )
        )
        unconditional_weights = np.zeros(steps.shape[1])
        keep_masks = find_locally_kept_contexts(levels, self.min_divergence)
        for depth, (level, keep_mask) in enumerate(zip(levels, keep_masks), 1):
            unconditional_weights[level.steps] += (
                level.weights * keep_mask[level.contexts]
            )
            local_keep_mask = np.delete(keep_mask, list(level.shared.values()))
            yield {
                "depth": depth,
                "tested": len(local_keep_mask),
                "kept": local_keep_mask.sum(),
            }
            for lineage, context in level.shared.items():
                gain, context_id = (
                    level.gains[context] / level.totals[context],
                    lineage[-1],
                )
                yield dict(
                    zip(
                        _PRUNING_FIELDS,
                        (depth, 1, int(keep_mask[context]), lineage, gain),
                    ),
                    name=context_id,
                )
                if not keep_mask[context]:
                    in_context = level.contexts == context
                    yield from iter_contributions(
                        level.steps[in_context], level.weights[in_context], context_id
                    )
        yield from iter_contributions(
            np.flatnonzero(unconditional_weights),
            unconditional_weights[unconditional_weights != 0],
            None,
        )

    def _shared(self, range_id: int, responses: pa.Table) -> Iterator[SharedContext]:
        for lineage, context in self.borders.shared_by(range_id).items():
            context_rows = responses.filter(pc.equal(responses["name"], lineage[-1]))
            tokens, counts = _flatten_lists(context_rows, "tokens", "counts")
            if len(tokens):
                totals = (
                    pc.sum(context_rows[name]).as_py() for name in ("total", "types")
                )
                yield SharedContext(lineage, context, *totals, tokens, counts)


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    """Return each request with token counts summed across all requests, plus the slice totals."""
    tokens, counts = _flatten_lists(questions, "tokens", "counts")
    inverse = arrays.distinct(tokens)[1]
    sums = np.bincount(inverse, counts).astype(np.int64)
    offsets = counts_to_offsets(pc.list_value_length(questions["tokens"]).to_numpy())
    totals = (
        np.full(len(questions), total) for total in (sums.sum(), np.count_nonzero(sums))
    )
    request_columns = questions.select(["asker", "name", "tokens"]).columns
    return pa.table(
        [*request_columns, pa.ListArray.from_arrays(offsets, sums[inverse]), *totals],
        _COUNT_RESPONSE_SCHEMA,
    )


def _flatten_lists(table: pa.Table, *column_names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in column_names]


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _unpack_shuffled_steps(shuffle_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated steps of a range and the offsets of each input row's steps."""
    parts = [unpacked(payload.as_py()) for payload in shuffle_rows["steps"]]
    return np.hstack(parts), counts_to_offsets([part.shape[1] for part in parts])


def _sum_document_scores(
    root: RootCounts, block: pa.Table, contributions: pa.Table
) -> pa.Table:
    (row,) = block.to_pylist()
    counts = root.count(unpacked(row["tokens"])[0])
    offsets = counts_to_offsets(row["n_tokens"])
    base_scores = arrays.sum_by_group(np.log10(root.chance(counts)), offsets)
    text_indices, weights = _flatten_lists(contributions, "texts", "weights")
    scores = {
        "doc_id": pa.array(row["doc_ids"], _LONG),
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(counts_to_offsets(counts > 0)[offsets]),
        "train_tokens": np.full(len(base_scores), root.tokens),
        "base_score": base_scores,
        "score": base_scores + np.bincount(text_indices, weights, len(base_scores)),
    }
    return pa.table(scores).filter(pa.array(row["is_wanted"]))
