"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

from tests.llm.support import lowered, split_words


def pattern_spans(text):
    def extract_digits(value):
        return [int(c) for c in value if c in "0123456789"]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], list(detectors).index(span[0])))


def windows(words, width):
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def near_duplicate_groups(texts, width):
    """Return the shingle count and connected component per id, using all-pairs Jaccard similarity."""
    shingles = {
        key: set(windows(split_words(lowered(text)), width))
        for key, text in texts.items()
    }
    groups = {key: {key} for key in texts}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            overlap = len(set_a & set_b)
            if 5 * overlap >= 4 * (len(set_a) + len(set_b) - overlap):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return {key: (len(shingles[key]), min(groups[key])) for key in texts}


def without_repeats(texts, width=50):
    """Deduplicate substrings across texts, returning the removed spans and remaining bytes per id."""
    seen, results = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        byte_windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for i, window in enumerate(byte_windows):
            if window in seen:
                removal_mask[i : i + width] = b"\1" * width
        seen.update(byte_windows)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[key] = [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], remaining
    return results


def contamination(texts, items, width=13):
    """Yield each text's word count, contaminated word positions and matching benchmark item ids."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    ngram_index = defaultdict(set)
    for key, text in items:
        for ngram in windows(tokenize(text), width):
            ngram_index[ngram].add(key)
    lengths = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if keys := ngram_index.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= keys
        yield len(words), matched_positions, sorted(map(str, matched_ids - {None}))


def tokens_of(text):
    return [*split_words(lowered(text)), None]


def unigram_scores(training_texts, texts):
    """Yield (token count, in-vocabulary count, training token count, log10 probability) per text."""
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = (total := counts.total()) + 0.1 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = windows(words, 5) if len(words) >= 5 else []
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def quality_level(text):
    """Return the lowest level at which the text passes, in thousandths of the default thresholds."""
    counts = quality_counts(text)
    chars = "".join(split_words(text))
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    ratios = [
        Fraction(counts["n_symbols"], len(chars)) / 10,
        Fraction(sum(not char.isalpha() for char in chars), len(chars)) / 30,
        Fraction(sum(map(str.isupper, chars)), len(chars)) / 30,
        Fraction(counts["n_dup_lines"], n_lines) / 30,
        Fraction(counts["n_repeat_words"], counts["n_words"]) / 20,
    ]
    return math.ceil(100_000 * max(ratios))


def certified_levels(examples, rate=Fraction(1, 20)):
    """Select a level per stratum by fixed-sequence testing on (stratum, text, is_good) examples."""
    strata, selected_levels = defaultdict(list), {}
    for stratum, text, is_good in examples:
        if not quality_counts(text)["base_failed"]:
            strata[stratum].append((quality_level(text), is_good))
    for stratum, samples in strata.items():
        n, best_gain = sum(is_good for _, is_good in samples), 0
        for level, lower in pairwise(
            [*sorted({level for level, _ in samples}, reverse=True), -1]
        ):
            rejected = Counter(
                is_good for sample_level, is_good in samples if sample_level >= level
            )
            lower_tail = range(rejected[1] + 1)
            p_value = sum(
                math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in lower_tail
            )
            if p_value > Fraction(1, 20) / len(strata):
                break
            if rejected[0] - rejected[1] > best_gain:
                best_gain, selected_levels[stratum] = (
                    rejected[0] - rejected[1],
                    (level + lower) // 2,
                )
    return selected_levels


def mix_targets(sizes, weights, budget=1.5, max_epochs=2):
    """Allocate the budget by weight, redistributing the excess until no source exceeds `max_epochs`."""
    capped = {}
    while uncapped := {s: weights[s] for s in sizes if s not in capped and weights[s]}:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            ]
        ):
            return dict.fromkeys(sizes, 0) | capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return dict.fromkeys(sizes, 0) | capped
