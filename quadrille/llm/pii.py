"""Detect and mask PII using fixed patterns supplemented by a semi-Markov CRF."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.frames import apply_text_kernel, with_struct_fields
from quadrille.llm.pii_features import Cues, Lattice
from quadrille.llm.pii_patterns import Span, exclude_overlapping, pattern_spans
from quadrille.llm.pii_surrogates import insert_surrogates
from quadrille.llm.semi_crf import Segments, SemiMarkovCRF
from quadrille.llm.texts import Texts
from quadrille.plans.stages import local_table

SPANS = "array<struct<kind: string, start: long, end: long>>"

_EXCERPT_CHARACTERS = 100
_SENTENCES_PER_BATCH = 48


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF with its entity type names and the candidate cues learned from its labels."""

    crf: SemiMarkovCRF
    kinds: tuple[str, ...]
    cues: Cues

    def tag(self, docs: DataFrame) -> DataFrame:
        """Add ``pattern_spans``, ``spans`` and ``masked_text``, without a shuffle.

        ``pattern_spans`` holds the validated matches of the fixed patterns. ``spans`` holds those
        matches plus the CRF entities that do not overlap them, sorted by start offset. In
        ``masked_text`` each span is replaced by its entity type, such as ``[EMAIL]``. Score ties
        between overlapping entities go to the one that ends later.

        Null or empty texts have no spans and are left unchanged. Long texts are not truncated.
        Rows are tagged independently, so duplicates get identical results. Other columns are
        preserved unless they share a name with an output column. Empty input produces an empty
        result.
        """
        schema = f"pattern_spans {SPANS}, spans {SPANS}, masked_text string"
        tagged = with_struct_fields(docs, apply_text_kernel(self._tag_run, schema))
        return tagged.withColumn(
            "masked_text", F.expr("coalesce(masked_text, string(text))")
        )

    def entities(self, texts: Texts) -> list[list[Span]]:
        """Return the entities in the most likely segmentation of each text."""
        lattice = Lattice(texts, self.cues)
        spans_by_text = [[] for _ in range(len(texts))]
        candidates = sorted(
            c for batch in lattice.candidates() for c in self.crf.contenders(batch)
        )
        predictions = [
            entity
            for _, text_candidates in groupby(candidates, lambda entity: entity.text)
            for entity in self.crf.best_segmentation(list(text_candidates))
        ]
        token_spans = (
            np.array([(e.text, e.start, e.end) for e in predictions], np.int64)
            .reshape(-1, 3)
            .T
        )
        for entity, start, end in zip(
            predictions, *_code_point_offsets(lattice, *token_spans)
        ):
            spans_by_text[entity.text].append(Span(self.kinds[entity.kind], start, end))
        return spans_by_text

    def _tag_run(self, texts: Texts) -> list[list]:
        strings = [texts[i].decode(errors="replace") for i in range(len(texts))]
        pattern_matches = [pattern_spans(text) for text in strings]
        spans = [
            sorted(
                matches + exclude_overlapping(matches, crf_spans),
                key=lambda span: span.start,
            )
            for matches, crf_spans in zip(pattern_matches, self.entities(texts))
        ]
        return [pattern_matches, spans, list(map(_mask_spans, strings, spans))]


def fit_pii_tagger(
    sentences: DataFrame, max_sentences: int = 2400, max_characters: int = 400
) -> PiiTagger:
    """Train a tagger on rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    Training uses up to ``max_sentences`` rows no longer than ``max_characters``, sampled by text
    hash. Null texts are ignored, and null spans are treated as empty. With no labelled spans, the
    tagger returns only fixed pattern matches. Labelled forms become candidates wherever they occur,
    so labelling ordinary lower-case words makes the tagger score nearly every segment.
    """
    short_sentences = sentences.where(F.length("text") <= max_characters).select(
        "text", "spans"
    )
    sampled_rows = short_sentences.orderBy(F.xxhash64("text")).take(max_sentences)
    examples = [
        (text, {(s.start, s.end): s.kind for s in spans or ()})
        for text, spans in sampled_rows
    ]
    kinds = tuple(sorted({kind for _, labels in examples for kind in labels.values()}))
    cues = _learn_cues(examples)
    batches = batched(examples, _SENTENCES_PER_BATCH)
    training_steps = [
        step
        for batch in batches
        for step in _build_training_batches(batch, kinds, cues)
    ]
    return PiiTagger(
        SemiMarkovCRF.fit(training_steps if kinds else [], len(kinds)), kinds, cues
    )


def generate_surrogate_sentences(
    docs: DataFrame, sentences: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate synthetic training rows for :func:`fit_pii_tagger` from an unlabelled corpus.

    Surrogate entities and hard negatives are inserted into short excerpts from up to ``sentences``
    documents, so the model also learns what the corpus's ordinary text looks like.
    """
    texts = docs.selectExpr("string(text)", f"xxhash64(string(text), {seed}) AS lot")
    excerpt_sql = (
        f"substr(text, 1 + pmod(lot, length(text)), {_EXCERPT_CHARACTERS}) AS excerpt"
    )
    excerpts_df = (
        texts.where("text != ''")
        .selectExpr("lot", excerpt_sql)
        .distinct()
        .orderBy("lot")
    )
    excerpts = [row.excerpt for row in excerpts_df.take(sentences)] or [""]
    rng = random.Random(seed)
    rows = (
        insert_surrogates(excerpts[i % len(excerpts)], rng) for i in range(sentences)
    )
    return local_table(docs.sparkSession, rows, f"text string, spans {SPANS}")


def _learn_cues(examples: Sequence[tuple]) -> Cues:
    """Learn candidate cues from the labelled spans that align with token boundaries."""
    lattice = _build_lattice(examples, Cues())
    bounds = lattice.tokens.bounds
    text_ids = np.repeat(np.arange(len(examples)), np.diff(bounds))
    positions = np.arange(len(text_ids)) - bounds[text_ids]
    token_by_start, token_by_end = (
        {
            boundary: token
            for token, boundary in enumerate(zip(text_ids.tolist(), offsets))
        }
        for offsets in _code_point_offsets(lattice, text_ids, positions, positions + 1)
    )
    spans = [
        (token_by_start[text_id, start], token_by_end[text_id, end])
        for text_id, (_, labels) in enumerate(examples)
        for start, end in labels
        if (text_id, start) in token_by_start
        and (text_id, end) in token_by_end
        and start < end
    ]
    return lattice.cues_for(*np.array(spans, np.int64).reshape(-1, 2).T)


def _build_lattice(examples: Sequence[tuple], cues: Cues) -> Lattice:
    return Lattice(
        Texts.of(pa.array([text for text, _ in examples], pa.string())), cues
    )


def _build_training_batches(
    examples: Sequence[tuple], kinds: tuple[str, ...], cues: Cues
) -> list[tuple[Segments, np.ndarray]]:
    """Return one batch of candidate segments and their labels, or ``[]`` if there are none."""
    lattice = _build_lattice(examples, cues)
    if not (candidate_batches := list(lattice.candidates())):
        return []
    segments = Segments(*map(np.concatenate, zip(*candidate_batches)))
    kind_to_id = {kind: i for i, kind in enumerate(kinds)}
    char_spans = zip(
        segments.texts.tolist(), *_code_point_offsets(lattice, *segments[:3])
    )
    labels = [
        kind_to_id.get(examples[text_id][1].get((start, end)), -1)
        for text_id, start, end in char_spans
    ]
    return [(segments, np.array(labels))]


def _code_point_offsets(
    lattice: Lattice, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[list[int]]:
    tokens = lattice.tokens
    token_offsets = lattice.tokens.bounds[text_ids]
    byte_offsets = np.stack(
        (tokens.starts[token_offsets + starts], tokens.ends[token_offsets + ends - 1])
    )
    return tokens.texts.code_points_before(text_ids, byte_offsets).tolist()


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Replace each span in ``text`` with its entity type.

    Returns None if there are no spans, to avoid sending unchanged text back to the JVM.
    """
    parts, cursor = [], 0
    for kind, start, end in spans:
        if end > cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = end
    return "".join(parts) + text[cursor:] if spans else None
