"""Groups rare spellings under common words at an edit distance of one.

Neighbours are found by scanning sorted candidate lists (see :mod:`quadrille.llm.edit_scan`). The
vocabulary is too large for a single list, so each list holds words of two consecutive lengths and
covers the pairs whose first mismatch falls within a range of positions. A list that is too large
for one task is split by bisecting that range: both words of a pair share the prefix before the
range and the suffix after it, so these serve as the blocking key. Every pair belongs to exactly
one list.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.arrays import changes
from quadrille.llm.blocks import block_bytes
from quadrille.llm.edit_scan import SortedWords
from quadrille.llm.frames import ascii_lower, checkpoint_and_free_shuffle
from quadrille.llm.texts import Texts
from quadrille.plans.skew import skew_join, lookup_join

LATIN_LETTER = r"[A-Za-z\u00C0-\u00FF]"

_BLOCKING_KEY_SQL = (
    "concat_ws(' ', shorter, low, high, left(word, low), right(word, shorter - high))"
)
# Estimated cost of a word to a task, in equivalent bytes of text.
_WORD_COST_SQL = "256L + 8L * length(word)"
_NEIGHBOUR_SCHEMA = "word string, n long, n_near long, nearest string, nearest_n long"


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters.

    A-Z are lowercased. Null and empty texts produce no words, long texts are never truncated, and
    duplicate rows produce duplicate words.
    """
    pattern = F.lit(f"{letter}{{{max(min_length, 1)},}}")
    matches = F.regexp_extract_all(F.col("text").cast("string"), pattern, 0)
    occurrences = docs.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn("word", ascii_lower("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return the count ``n`` of each ``word`` meeting the length (code points) and count minima."""
    # A single condition makes the length check run once per word rather than once per occurrence.
    qualifies = (
        F.when(F.col("n") >= min_count, F.length("word")).otherwise(-1) >= min_length
    )
    return occurrences.groupBy("word").agg(F.count("*").alias("n")).where(qualifies)


def group_spellings(vocabulary: DataFrame, min_ratio: float = 5) -> DataFrame:
    """Map each ``word``, given its count ``n``, to a canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbours
    if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most
    frequent neighbour, with ties broken by code-point order, provided it is at least ``min_ratio``
    times as frequent; otherwise it is null. ``root`` is the end of the chain of forms, or the word
    itself if it has no form.

    Counts of duplicate words are summed. Null words and words with a null or non-positive count are
    dropped. Words of any length are compared in full, including the empty string. Other columns are
    ignored, and an empty input gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    grouped = vocabulary.groupBy(F.col("word").cast("string").alias("word"))
    words = grouped.agg(F.sum("n").cast("long").alias("n")).where(
        "word IS NOT NULL AND n > 0"
    )
    candidates, num_tasks = _build_candidate_lists(words)
    keyed = candidates.withColumns(
        {
            "list": F.expr(_BLOCKING_KEY_SQL),
            "task": F.expr(f"hash({_BLOCKING_KEY_SQL})"),
        }
    )
    keyed = keyed.withColumn("task", F.pmod("task", F.lit(num_tasks))).repartitionById(
        num_tasks, "task"
    )
    best = F.expr(
        "min(struct(-nearest_n AS rarity, nearest)) FILTER (WHERE n_near > 0) AS best"
    )
    form_n = -F.col("best.rarity")
    meets_ratio = form_n >= min_ratio * F.col("n")
    spellings = checkpoint_and_free_shuffle(
        keyed.groupBy("task")
        .applyInArrow(_find_near_words, _NEIGHBOUR_SCHEMA)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best)
        .withColumn("form", F.when(meets_ratio, F.col("best.nearest")))
        .withColumn("form_n", F.when(meets_ratio, form_n))
        .drop("best")
    )
    joined = spellings.join(_resolve_roots(spellings), "word", "left")
    return joined.selectExpr(
        "word", "form", "coalesce(root, word) root", "n", "n_near", "form_n"
    )


def _build_candidate_lists(words: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per word and candidate list, and the number of tasks the lists require.

    A list covers the pairs whose shorter word has length ``shorter`` and whose common prefix length
    is in ``[low, high)``. When that range holds a single value, the list has at most one word per
    letter or pair of letters in the alphabet.
    """
    spark = words.sparkSession
    max_bytes = block_bytes(words.sparkSession)
    lengths = "explode(array(length(word) - 1, length(word))) AS shorter"
    candidates = words.selectExpr("*", lengths).selectExpr(
        "*", "0 AS low", "shorter + 1 AS high"
    )
    while True:
        candidates = checkpoint_and_free_shuffle(candidates)
        keyed = candidates.withColumn("key", F.expr(f"xxhash64({_BLOCKING_KEY_SQL})"))
        costs = (
            keyed.where("high - low > 1")
            .groupBy("key")
            .agg(F.expr(f"sum({_WORD_COST_SQL}) AS load"))
        )
        if (
            oversized := checkpoint_and_free_shuffle(
                costs.where(F.col("load") > max_bytes)
            )
        ).isEmpty():
            total = candidates.selectExpr(
                f"coalesce(sum({_WORD_COST_SQL}), 0)"
            ).first()[0]
            return candidates, max(
                math.ceil(total / max_bytes), spark.sparkContext.defaultParallelism
            )
        midpoint = "int((low + high) DIV 2)"
        halves = (
            f"array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high))"
        )
        candidates = lookup_join(keyed, oversized, ["key"], "left").selectExpr(
            "word",
            "n",
            "shorter",
            f"inline(IF(load IS NULL, array(struct(low, high)), {halves}))",
        )


def _find_near_words(lists: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour within each candidate list."""
    lists = lists.sort_by(
        [("list", "ascending"), ("word", "ascending")]
    ).combine_chunks()
    list_ids = lists["list"].chunk(0).dictionary_encode().indices.to_numpy()
    words = SortedWords(Texts.of(lists["word"]), changes(list_ids))
    left, right = words.near_pairs()
    shorter, low, high = (
        lists[name].to_numpy()[left] for name in ("shorter", "low", "high")
    )
    prefix_lengths = words.common_prefix(left, right)
    belongs_to_list = np.minimum(words.lengths[left], words.lengths[right]) == shorter
    belongs_to_list &= (low <= prefix_lengths) & (prefix_lengths < high)
    left, right = left[belongs_to_list], right[belongs_to_list]

    by_frequency = pc.sort_indices(
        lists, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    endpoints = np.append(left, right)
    best_rank = np.full(len(lists), len(lists) - 1)
    np.minimum.at(
        best_rank, endpoints, np.argsort(by_frequency)[np.append(right, left)]
    )
    counts = np.bincount(endpoints, minlength=len(lists))
    nearest = lists.select(["word", "n"]).take(
        pa.array(by_frequency[best_rank], mask=counts == 0)
    )
    columns = [lists["word"], lists["n"], counts, *nearest.columns]
    return pa.table(columns, ["word", "n", "n_near", "nearest", "nearest_n"])


def _resolve_roots(spellings: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form. Pointer jumping doubles the hops each round."""
    roots = spellings.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS beyond")
        joined = checkpoint_and_free_shuffle(
            skew_join(roots, next_hops, ["root"], "left")
        )
        roots = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined.where("beyond IS NOT NULL").isEmpty():
            return roots
