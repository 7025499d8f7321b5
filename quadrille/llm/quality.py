"""Quality filters with statistically calibrated cutoffs, using only DataFrame operations.

Each rule rejects a document when a ratio, such as its fraction of symbols, is too high. Cutoffs are
calibrated per stratum on labelled documents, as in Learn-then-Test (Angelopoulos et al., 2021).
Candidates come from a fixed grid: at each *level*, every rule's cutoff is level / 1000 times its
baseline threshold. A level is *certified* if an exact binomial test shows that the combined false
rejection rate of all rules is within the target. Levels are tested in a fixed sequence from lenient
to strict, with a Bonferroni correction across strata, so any certified level may be selected.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrille.functions.expressions import double, let, quoted
from quadrille.llm.frames import checkpoint_and_free_shuffle, with_struct_fields
from quadrille.llm.texts import WORD_PATTERN
from quadrille.plans.skew import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Rule name -> (numerator column, denominator column, baseline threshold in percent).
RULES = {
    "symbols": ("n_symbols", "word_chars", 10),
    "non_letters": ("n_non_letters", "word_chars", 30),
    "capitals": ("n_capitals", "word_chars", 30),
    "duplicate_lines": ("n_dup_lines", "n_lines", 30),
    "repeated_words": ("n_repeat_words", "n_words", MAX_REPEAT_PERCENT),
}

_LEVELS = 1000


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules and a ``base_failed`` flag, without a shuffle.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points
    in words) and its subsets ``n_symbols``, ``n_capitals`` and ``n_non_letters``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line), and ``n_repeat_words``
    (words covered by a repeated 5-gram). A text fails the base check if it has fewer than MIN_WORDS
    words, or if more than MAX_REPEAT_PERCENT percent of them are repeated.

    Null or empty texts get zero counts and fail. Runtime is O(n log n) in the text length. Rows are
    measured independently. Existing columns are preserved unless an added column has the same name.
    """
    counts_sql = f"""named_struct(
        'n_words', bigint(size(t.words)),
        'word_chars', bigint(length(array_join(t.words, ''))),
        'n_symbols', {_count_characters_sql("[#*$%&|<>]")},
        'n_capitals', {_count_characters_sql(r"\p{Lu}")},
        'n_non_letters', {_count_characters_sql(r"[^\p{L}\x20\x09-\x0D]")},
        'n_lines', bigint(size(t.lines)),
        'n_dup_lines', bigint(size(t.lines) - size(array_distinct(t.lines))),
        'n_repeat_words', {_count_repeated_words_sql("t.words")}
    )"""
    tokenized_sql = rf"""named_struct(
        'text', whole,
        'words', regexp_extract_all(whole, r'{WORD_PATTERN}', 0),
        'lines', filter(split(whole, '\n'), line -> line RLIKE r'{WORD_PATTERN}')
    )"""
    metrics_sql = let(
        "t", let("whole", "coalesce(string(text), '')", tokenized_sql), counts_sql
    )
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(docs, F.expr(metrics_sql)).withColumn(
        "base_failed", F.expr(failed_sql)
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate per-stratum rule cutoffs from ``labels``, whose ``quality`` column is 0 or 1.

    Returns ``stratum``, ``rule``, ``cutoff`` and the supporting counts. With the given
    ``confidence``, the combined rules reject at most ``max_false_rejection`` of the good documents
    that pass the base check, in all strata simultaneously. The certified level with the fewest
    errors on the labels is selected, with ties going to the most lenient. It is then moved halfway
    to the level of the next lower labelled document. A stratum is omitted if it has too few labels
    to certify a level, or if no level reduces the errors. Empty input gives an empty result.

    All labelled documents are used. Null labels and ids are ignored, an id with several labels is
    good if any is positive, and duplicate rows count once. Null is treated as a separate stratum.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int") > 0).alias("good")
    )
    histogram = checkpoint_and_free_shuffle(
        metrics.where(~F.col("base_failed"))
        .select("doc_id", _stratum_key(stratum), _passing_level().alias("level"))
        .join(doc_labels.where("good IS NOT NULL"), "doc_id")
        .distinct()
        .groupBy("stratum", "level")
        .agg(F.expr("count_if(good) AS good"), F.expr("count_if(NOT good) AS bad"))
    )
    good_counts = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    max_rejections = _allowed_rejections(
        max_false_rejection, (1 - confidence) / max(good_counts.count(), 1)
    )
    level_desc_window = Window.partitionBy("stratum").orderBy(F.desc("level"))
    next_lower_level = F.lead("level", default=-1).over(level_desc_window)
    level_stats = F.struct(
        "chosen", "n_good", "allowed", "good_rejected", "bad_rejected"
    )
    cutoff_entries = (
        f"'{rule}', chosen * {RULES[rule][-1]} / {100 * _LEVELS}" for rule in RULES
    )
    return (
        histogram.join(good_counts.withColumn("allowed", max_rejections), "stratum")
        .withColumn("good_rejected", F.sum("good").over(level_desc_window))
        .withColumn("bad_rejected", F.sum("bad").over(level_desc_window))
        .withColumn("chosen", F.floor((F.col("level") + next_lower_level) / 2))
        .where("good_rejected <= allowed AND bad_rejected > good_rejected")
        .groupBy("stratum")
        .agg(
            F.max_by(
                level_stats, F.expr("(bad_rejected - good_rejected, level)")
            ).alias("best")
        )
        .select("stratum.*", "best.*")
        .selectExpr(
            "stratum",
            f"explode(map({', '.join(cutoff_entries)})) AS (rule, cutoff)",
            "* EXCEPT (stratum, chosen)",
        )
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``broken_rules`` (the rules whose ratios exceed their cutoffs) and a ``kept`` flag.

    A document is kept if it passes the base check and violates no rule; a ratio equal to its cutoff
    passes. In a stratum without cutoffs, only the base check applies. Existing columns with the
    same names as the added ones are replaced. Empty input gives an empty result.
    """
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "limits"
    )
    stratum_cutoffs = checkpoint_and_free_shuffle(
        cutoffs.groupBy(_stratum_key("stratum")).agg(cutoff_map)
    )
    ratios = F.create_map(
        *(c for rule in RULES for c in (F.lit(rule), _rule_ratio(rule)))
    )
    input_row = F.struct("*").alias("row")
    rows = metrics.select(
        _stratum_key(stratum), "doc_id", ratios.alias("shares"), input_row
    )
    violations = F.expr(
        "map_keys(map_filter(shares, (rule, share) -> share > limits[rule]))"
    )
    row = F.col("row").withField("broken_rules", violations).alias("row")
    evaluated = (
        lookup_join(rows, stratum_cutoffs, ["stratum"], "left")
        .select(row)
        .select("row.*")
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(broken_rules) = 0")
    )


def _count_characters_sql(pattern: str) -> str:
    return (
        f"bigint(length(array_join(regexp_extract_all(t.text, r'{pattern}+', 0), '')))"
    )


def _count_repeated_words_sql(words: str) -> str:
    """Build SQL that counts the words covered by n-grams occurring more than once.

    Most texts have no duplicate n-gram hashes and short-circuit to 0. For the rest, sort the
    n-grams so duplicates are adjacent, then sum the words each covers beyond the previous repeat.
    """
    ngram = ", ".join(f"{words}[at + {offset}]" for offset in range(WINDOW_WORDS))
    starts = f"sequence(0, size({words}) - {WINDOW_WORDS})"
    distinct_hashes = (
        f"size(array_distinct(transform({starts}, at -> xxhash64({ngram}))))"
    )
    entry = f"named_struct('window', concat_ws(' ', {ngram}), 'at', at)"
    dup_starts = "filter(s, (w, n) -> w.window IN (get(s, n - 1).window, get(s, n + 1).window)).at"
    sorted_starts = let(
        "s",
        f"sort_array(transform({starts}, at -> {entry}))",
        f"sort_array({dup_starts})",
    )
    increments = f"transform(r, (at, n) -> least(at - get(r, n - 1), {WINDOW_WORDS}))"
    return f"""CASE
        WHEN size({words}) <= {WINDOW_WORDS} THEN 0L
        WHEN {distinct_hashes} > size({words}) - {WINDOW_WORDS} THEN 0L
        ELSE {let("r", sorted_starts, f"aggregate({increments}, 0L, (total, gain) -> total + gain)")}
    END"""


def _stratum_key(column: str) -> Column:
    """Wrap the stratum in a struct to make it a null-safe join key."""
    return F.struct(F.col(quoted(column)).cast("string").alias("stratum")).alias(
        "stratum"
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator, _ = RULES[rule]
    return F.expr(f"{numerator} / greatest({denominator}, 1)")


def _passing_level() -> Column:
    """Return the strictest level at which a document passes every rule."""
    levels = (
        F.expr(
            f"ceil({100 * _LEVELS} * {numerator} / ({threshold} * greatest({denominator}, 1)))"
        )
        for numerator, denominator, threshold in RULES.values()
    )
    return F.greatest(*levels)


def _allowed_rejections(rate: float, significance: float) -> Column:
    """Return the largest k with P(Binomial(n_good, rate) <= k) <= significance, or -1 if none."""
    initial_sql = f"""named_struct(
        'log_chance', n_good * {double(math.log1p(-rate))}, 'below', 0D, 'allowed', -1L
    )"""
    merge_sql = f"""named_struct(
        'log_chance', s.log_chance + ln((n_good - k) / (k + 1) * {double(rate / (1 - rate))}),
        'below', s.below + exp(s.log_chance),
        'allowed', IF(s.below + exp(s.log_chance) <= {double(significance)}, k, s.allowed)
    )"""
    counts_sql = f"sequence(0L, floor(n_good * {double(rate)}))"
    return F.expr(
        f"aggregate({counts_sql}, {initial_sql}, (s, k) -> {merge_sql}).allowed"
    )
