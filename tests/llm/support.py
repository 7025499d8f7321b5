"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame

from quadrille.plans.stages import local_table

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ré vo zü pi an ol".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "é",
    "x" * 70_000,
    "ab " * 30_000,
    "\x00 \U0001f600 1",
]

# Names that collide with the operators' internal columns or need special quoting.
CLASHING_COLUMNS = (
    "row block holder spans score kept size origin group stratum pieces a.b x`y".split()
)


def documents(spark, texts, partitions=3) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame from pairs, or from texts using sequential IDs."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return local_table(spark, rows, "doc_id long, text string").coalesce(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'other' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS)
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by ``doc_id`` ascending with nulls last."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))


def random_text(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


def lowered(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
