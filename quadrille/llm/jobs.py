"""Jobs that run each corpus operator on a folder of Parquet tables.

The folder contains ``documents.parquet`` (doc_id, text, lang, source) and, for the jobs that need
them, ``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text) and
``conversations.parquet`` (conv_id, turn, role, text). Jobs that train a model exclude one fold of
the documents from training and flag it as ``held_out``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.llm.chats import format_chats
from quadrille.llm.decontamination import find_contamination
from quadrille.llm.frames import select_id_and_text, checkpoint_and_free_shuffle
from quadrille.llm.language_id import fit_language_model
from quadrille.llm.minhash import SimilarityConfig
from quadrille.llm.mixing import Mix, mix_sources
from quadrille.llm.near_duplicates import group_near_duplicates
from quadrille.llm.pii import fit_pii_tagger, generate_surrogate_sentences
from quadrille.llm.pii_patterns import PATTERN_KINDS
from quadrille.llm.quality import apply_cutoffs, calibrate_cutoffs, measure_quality
from quadrille.llm.repeats import remove_repeats
from quadrille.llm.search import rank_documents
from quadrille.llm.spelling import count_words, group_spellings, word_occurrences
from quadrille.llm.suffix_tree_model import fit_suffix_tree
from quadrille.llm.token_files import read_token_files, write_token_files
from quadrille.llm.toxicity import fit_toxicity
from quadrille.plans.stages import new_warehouse_path, ensure_parallelism

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII pattern match counts by kind, a hash of the matches, and all spans as a string."""
    docs = select_id_and_text(_read_documents(spark, folder))

    def count_matches(kind: str) -> str:
        return f"bigint(size(filter(pattern_spans, s -> s.kind = '{kind}')))"

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return (
        fit_pii_tagger(generate_surrogate_sentences(docs))
        .tag(docs)
        .selectExpr(
            "doc_id",
            *(f"{count_matches(kind)} AS n_{kind}" for kind in PATTERN_KINDS),
            f"sha2({serialize_spans('pattern_spans')}, 256) AS base_sha256",
            f"{serialize_spans('spans')} AS spans",
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components by word-bigram Jaccard similarity >= 0.8."""
    return group_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on four of five folds."""
    docs = select_id_and_text(_read_documents(spark, folder)).withColumn(
        "held_out", _in_fold(0, folds=5)
    )
    model = fit_toxicity(
        docs.where("NOT held_out"), read_table(spark, folder, "labels")
    )
    return model.score(docs).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte repeats of earlier documents; return counts and a hash of the remainder."""
    return remove_repeats(
        select_id_and_text(read_table(spark, folder, "documents"))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item IDs."""
    docs = select_id_and_text(_read_documents(spark, folder))
    return find_contamination(docs, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fit on nine of ten folds."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, folds=10)
    scores = fit_suffix_tree(docs, held_out=held_out).score()
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's cutoffs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    metrics_df = checkpoint_and_free_shuffle(measure_quality(docs).drop("text"))
    cutoffs = calibrate_cutoffs(metrics_df, read_table(spark, folder, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = apply_cutoffs(metrics_df, cutoffs)
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that :func:`plan_training_mix` takes from each document."""
    return plan_training_mix(read_table(spark, folder, "documents")).taken()


def token_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back per-document statistics."""
    return export_tokens(read_table(spark, folder, "documents"), output)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language with a model trained on three of four folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", _in_fold(2, folds=4))
    predictions_df = fit_language_model(docs.where("NOT held_out")).identify(docs)
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "bigint(size(lang_spans)) AS n_spans",
    )


def find_best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return rank_documents(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def find_spelling_variants(
    spark: SparkSession, folder: str, min_length: int = 6
) -> DataFrame:
    """Return each word seen at least five times with its likely spelling correction, if any."""
    occurrences = word_occurrences(_read_documents(spark, folder), min_length)
    return group_spellings(count_words(occurrences, min_length))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant turns."""
    return format_chats(read_table(spark, folder, "conversations"))


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 150% of the corpus, with source weights cycling 3, 1, 2 and up to 2 epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Loads TOKENIZER_FILE from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    output = output or new_warehouse_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output, tokenizer_path, END_OF_DOCUMENT)
    tokens_df = read_token_files(docs.sparkSession, output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Rows with a null ID belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
