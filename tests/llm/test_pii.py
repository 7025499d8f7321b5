"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.llm.pii import SPANS, fit_pii_tagger, generate_surrogate_sentences
from quadrille.llm.pii_patterns import pattern_spans
from quadrille.llm.pii_surrogates import insert_surrogates
from quadrille.llm.semi_crf import Segments, SemiMarkovCRF
from quadrille.llm.texts import Texts
from quadrille.plans.stages import local_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    with_clashing_columns,
)

FRAGMENTS = [
    *"a_@.-+ (é",
    "b.c",
    "1.2",
    "255",
    "256",
    "007",
    "+1 5",
    "4111 1111",
    "1111-1111",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(9)
    texts = [
        f"{random_text(rng, 9)}. {random_text(rng, 30).capitalize()}."
        for _ in range(500)
    ]
    docs = documents(spark, texts)
    return fit_pii_tagger(generate_surrogate_sentences(docs))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == brute_force.pattern_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a.b ", "+1", "a@"])
def test_patterns_take_linear_time(unit):
    assert len(pattern_spans(unit * 300_000)) in (0, 75_000)


def segmentations(size, max_length, num_kinds, start=0):
    if start == size:
        yield []
    for end in range(start + 1, min(start + max_length, size) + 1):
        for kind in range(-1 if end == start + 1 else 0, num_kinds):
            for rest in segmentations(size, max_length, num_kinds, end):
                yield [(start, end, kind), *rest]


@pytest.mark.parametrize("seed", range(15))
def test_crf_inference_matches_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 3, 6) + 1)
    ]
    feature_ids = np.arange(len(spans))[:, None]
    segments = Segments(np.zeros(len(spans), int), *np.array(spans).T, feature_ids)
    model = SemiMarkovCRF(rng.normal(-1, 2, (len(spans), 2)), rng.normal(0, 2, (3, 3)))
    model.transitions[-1, -1] = 0

    def score_path(path):
        kinds = [-1, *(kind for *_, kind in path), -1]
        entity_scores = (
            model.weights[spans.index((start, end)), kind]
            for start, end, kind in path
            if kind >= 0
        )
        return sum(entity_scores) + model.transitions[kinds[:-1], kinds[1:]].sum()

    paths = list(segmentations(6, 3, 2))
    best = model.best_segmentation(sorted(model.contenders(segments)))
    expected_entities = [
        segment for segment in max(paths, key=score_path) if segment[2] >= 0
    ]
    assert [
        (entity.start, entity.end, entity.kind) for entity in best
    ] == expected_entities
    weights = np.exp([score_path(path) for path in paths])
    expected = [
        [weights @ [(*s, k) in path for path in paths] for k in (0, 1)] for s in spans
    ]
    marginals = model.marginals(segments, model.scores(segments))[0]
    assert marginals == pytest.approx(np.array(expected) / weights.sum())


def test_breaks_ties_in_favor_of_later_entity():
    segments = Segments(
        np.zeros(2, int), np.array([0, 1]), np.array([2, 3]), np.zeros((2, 1), int)
    )
    model = SemiMarkovCRF(np.ones((1, 1)), np.zeros((2, 2)))
    (entity,) = model.best_segmentation(sorted(model.contenders(segments)))
    assert (entity.start, entity.end) == (1, 3)


def test_detects_held_out_entities_and_ignores_plain_text(tagger):
    rng = random.Random(10)
    examples = [insert_surrogates(random_text(rng, 12), rng) for _ in range(300)] + [
        (random_text(rng, 5000), [])
    ]
    predictions = tagger.entities(Texts.of(pa.array([text for text, _ in examples])))
    true_positives = sum(
        len(set(predicted) & set(spans))
        for predicted, (_, spans) in zip(predictions, examples)
    )
    assert true_positives > 0.97 * sum(map(len, predictions)) and predictions[-1] == []
    assert true_positives > 0.9 * sum(len(spans) for _, spans in examples)


def test_model_detects_pii_missed_by_patterns(spark, tagger):
    text = (
        "é Dr. Quillon lives at 12 Acacia Avenue, call (020) 555-0143 or jo at example dot org.\n"
        'Version 2.0 of 1999 uses token = "9f86d081884c7d659a2feaa0c55ad015" from 10.0.0.1'
    )
    (row,) = records(tagger.tag(documents(spark, [text])))
    assert [span["kind"] for span in row["pattern_spans"]] == ["ip"]
    assert row["masked_text"] == (
        "é Dr. [NAME] lives at [ADDRESS], call [PHONE] or [EMAIL].\n"
        'Version 2.0 of 1999 uses token = "[SECRET]" from [IP]'
    )


def test_learns_new_entity_types_from_custom_annotations(spark):
    rows = [
        (f"see badge XK-{n} on page {n}", [("badge", 10, 16)]) for n in range(100, 400)
    ]
    rows += [(None, None), ("no", None)]
    train_df = local_table(spark, rows, f"text string, spans {SPANS}")
    tagged_df = fit_pii_tagger(train_df).tag(
        documents(spark, ["on page 870, badge QR-999 is due"])
    )
    assert records(tagged_df)[0]["masked_text"] == "on page 870, badge [BADGE] is due"


def test_detects_names_starting_with_non_ascii_capitals(tagger):
    names = ["Özdemir", "Émile Zola", "Жуков"]
    predictions = tagger.entities(
        Texts.of(pa.array([f"ask Dr. {name} about it" for name in names]))
    )
    assert predictions == [[("name", 8, 8 + len(name))] for name in names]


@pytest.mark.parametrize(
    "lead_in, form",
    [
        ("signed ", lambda word: f"É{word} Ø{word}"),
        ("signed ", lambda word: f"{word} {word[::-1]}".upper()),
        ("password: ", lambda word: word),
        ("", lambda word: f"#{word}!"),
    ],
    ids=["accented", "all capitals", "lower case", "between signs"],
)
def test_detects_every_labelled_surface_form(spark, lead_in, form):
    rng, rows = random.Random(21), []
    for _ in range(320):
        prefix = f"{random_text(rng, 3)} {lead_in}"
        entity = form("".join(rng.choices("bcdfghjqwx", k=7)))
        span = ("private", len(prefix), len(prefix + entity))
        rows.append((f"{prefix}{entity} {random_text(rng, 3)}", [span]))
    tagger = fit_pii_tagger(
        local_table(spark, rows[20:], f"text string, spans {SPANS}")
    )
    texts, spans = map(list, zip(*rows[:20]))
    assert tagger.entities(Texts.of(pa.array(texts))) == spans


def test_handles_edge_case_rows_and_empty_tables(spark, tagger):
    long_text = "ab " * 100_000 + "jo@example.org"
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, long_text), (None, long_text)], 8)
    )
    *edge_case_rows, first, second = records(tagger.tag(docs))
    assert [(row["spans"], row["masked_text"]) for row in edge_case_rows] == [
        ([], text) for text in EDGE_CASE_TEXTS
    ]
    assert first == second
    assert first["spans"] == [{"kind": "email", "start": 300_000, "end": 300_014}]
    untrained_tagger = fit_pii_tagger(
        generate_surrogate_sentences(docs.limit(0), 5).limit(0)
    )
    assert (
        records(untrained_tagger.tag(docs))[-1] == first
        and tagger.tag(docs.limit(0)).isEmpty()
    )
