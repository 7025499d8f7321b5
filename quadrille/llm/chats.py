"""Formats conversations for training, with a loss mask, and parses them back.

A conversation is the set of rows sharing a ``conv_id``, each with a ``turn``, ``role`` and
``text``. Every rendered text is re-parsed and validated against those rows before it is returned;
see :mod:`quadrille.llm.chat_grammar`.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.llm.blocks import block_bytes
from quadrille.llm.chat_grammar import ChatTemplate, Turn
from quadrille.llm.frames import (
    RUN_BYTES,
    apply_text_kernel,
    limit_arrow_batch_size,
    checkpoint_and_free_shuffle,
    with_struct_fields,
)
from quadrille.llm.texts import Texts
from quadrille.plans.skew import lookup_join
from quadrille.plans.stages import Batches

_PIECE_SCHEMA = (
    "conv_id long, text string, loss_spans array<struct<start: long, end: long>>"
)
_PARSED_CHAT_SCHEMA = (
    "turns array<struct<role: string, text: string>>, loss_text string"
)
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
# Per-turn size overhead, in addition to its role and text.
_TURN_BYTES = 64
_PREFIX_CHARS = 32


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    piece_bytes: int = 4 << 20,
) -> DataFrame:
    """Render conversations as ``conv_id``, ``text``, ``loss_spans``, ``piece`` and ``is_whole``.

    The spans, in code points, cover exactly the text of the ``trained_roles``. A conversation of up
    to about ``piece_bytes`` is returned in one row. A longer one is distributed across tasks and
    split at turn boundaries into pieces, ordered by ascending ``piece``.

    Turns are ordered by ``turn`` with nulls last, with ties broken by role and then text. Duplicate
    rows are kept. A null role or text is treated as empty, and text is never truncated. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = turns.sparkSession
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    keyed = turns.selectExpr(
        "bigint(conv_id)", "turn", *string_exprs, "xxhash64(conv_id) AS key"
    )
    size = F.expr(
        f"sum({_TURN_BYTES}L + octet_length(role) + octet_length(text)) AS size"
    )
    oversized_key = F.when(F.col("size") > piece_bytes, F.col("key")).alias("key")
    sizes = checkpoint_and_free_shuffle(
        keyed.groupBy("key")
        .agg(size)
        .groupBy(oversized_key)
        .agg(F.sum("size").alias("size"))
    )
    total_bytes = dict(sizes.groupBy(F.isnull("key")).sum("size").collect())
    sort_cols = ["conv_id", F.asc_nulls_last("turn"), "role"]

    def get_num_partitions(is_whole: bool) -> int:
        min_partitions = math.ceil(
            total_bytes.get(is_whole, 0) / (4 * block_bytes(spark))
        )
        return max(min_partitions, spark.sparkContext.defaultParallelism)

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            for piece in _pieces(
                map(itemgetter("role", "text"), conv_rows), piece_bytes
            ):
                text, parsed = template.render(piece)
                spans = [
                    (turn.start, turn.end)
                    for turn in parsed
                    if turn.role in trained_roles
                ]
                yield {"conv_id": conv_id, "text": text, "loss_spans": spans}

    def sort_and_render(df: DataFrame) -> DataFrame:
        ordered = df.sortWithinPartitions(*sort_cols, "text").select(
            "conv_id", "role", "text"
        )
        return _transform_rows(ordered, render_partition, _PIECE_SCHEMA)

    if False in total_bytes:
        joined = lookup_join(keyed, sizes, ["key"], "left")
        keyed = joined.where("size IS NULL")
        oversized = joined.where("size IS NOT NULL")
    whole = sort_and_render(keyed.repartition(get_num_partitions(True), "conv_id"))
    whole = whole.selectExpr("*", "0L AS piece", "true AS is_whole")
    if False not in total_bytes:
        return whole
    text_prefix = F.substring("text", 1, _PREFIX_CHARS)
    pieces = sort_and_render(
        oversized.repartitionByRange(get_num_partitions(False), *sort_cols, text_prefix)
    )
    return whole.union(
        checkpoint_and_free_shuffle(
            pieces.selectExpr("*", "monotonically_increasing_id()", "false")
        )
    )


def parse_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each ``text``, adding its ``turns`` and the ``loss_text`` covered by its loss mask."""

    def parse_batch(texts: Texts, masks: pa.Array) -> list[list]:
        decoded = [texts[i].decode() for i in range(len(texts))]
        turns = [[turn[:2] for turn in template.parse(text)] for text in decoded]
        loss_texts = [
            "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in mask or ()
            )
            for text, mask in zip(decoded, masks.to_pylist())
        ]
        return [turns, loss_texts]

    return with_struct_fields(
        formatted,
        apply_text_kernel(parse_batch, _PARSED_CHAT_SCHEMA, F.col("loss_spans")),
    )


def digest_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return the sizes and SHA-256 digests of each.

    ``turns_sha256`` covers the role and the text of each turn, each followed by a line feed.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss mask. A digest must be
    computed sequentially, so the pieces of a long conversation are streamed through a single task.
    """

    def parse_and_measure(df: DataFrame) -> DataFrame:
        return parse_chats(df, template).selectExpr(
            *("conv_id", "piece", "loss_text", "bigint(size(turns)) AS n_turns"),
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS said",
            "bigint(length(loss_text)) AS loss_chars",
            "bigint(length(text)) AS formatted_chars",
        )

    def digest_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
            sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for piece in pieces:
                sizes = {name: size + piece[name] for name, size in sizes.items()}
                turns_hash.update(piece["said"].encode())
                loss_hash.update(piece["loss_text"].encode())
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **sizes, **digests}

    digests = {
        "turns_sha256": F.sha2("said", 256),
        "loss_sha256": F.sha2("loss_text", 256),
    }
    whole = parse_and_measure(formatted.where("is_whole")).withColumns(digests)
    pieces = parse_and_measure(formatted.where("NOT is_whole")).repartition("conv_id")
    streamed = _transform_rows(
        pieces.sortWithinPartitions("conv_id", "piece"),
        digest_partition,
        _DIGEST_SCHEMA,
    )
    return whole.select(streamed.columns).union(streamed)


def _pieces(turns: Iterable[Turn], max_size: int) -> Iterator[list[Turn]]:
    """Group consecutive turns into pieces up to ``max_size``. An oversized turn gets its own."""
    piece, piece_size = [], 0
    for role, text in turns:
        turn_size = _TURN_BYTES + len(role) + len(text)
        if piece and piece_size + turn_size > max_size:
            yield piece
            piece, piece_size = [], 0
        piece.append((role, text))
        piece_size += turn_size
    yield piece


def _transform_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` and batch the output by size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(batches: Batches) -> Batches:
        buffer, size = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            if (size := size + _TURN_BYTES + len(row.get("text", ""))) > RUN_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform_partition, schema)
