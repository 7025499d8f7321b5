"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns,
regardless of name. Every stage accepts empty input. Documents without text are never flagged as
toxic, duplicate or contaminated; the mixing stage drops them because they contain no words.

Text is processed in full, regardless of length. Duplicate rows are collapsed by near-deduplication
and counted individually in all other stages. Thresholds are inclusive: a toxicity score of 0.5, a
similarity of 0.8 or 5% contaminated words is enough to flag a document. Deduplication keeps the
document with the smallest id, and rows that share an id are written in a deterministic order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.llm.decontamination import find_contamination
from quadrille.llm.jobs import export_tokens, read_table, plan_training_mix
from quadrille.llm.near_duplicates import drop_near_duplicates
from quadrille.llm.toxicity import fit_toxicity
from quadrille.plans.stages import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents predicted to be toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.score(_wrap_row_with_text(docs)).where("predicted = 0").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    flagged_df = find_contamination(
        _wrap_row_with_text(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source meets its target share of words."""
    mixed_df = plan_training_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new directory and return each row's location in those files."""
    return export_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _wrap_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct to avoid collisions with added columns."""
    return docs.select("text", F.struct("*").alias("row"))
