"""Turn raw documents into packed training sequences: language filtering, near-dedup, substring dedup, packing.

Every stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the last
preserve their input columns, including extra ones. Empty input produces empty output at every stage.

As an application, the pipeline sets one session default: small Arrow batches, unless a size is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, crc32, length, struct

from threadlens.llm import language_id, minmax_hash, packing, substring_dedup
from threadlens.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER, read_table
from threadlens.llm.sessions import use_small_batches
from threadlens.llm.word_memo import resolve_tokenizer_path
from threadlens.operators.joins import might_match
from threadlens.scratch import IterationCheckpoint, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that clearly match no known language.

    Drops unknown scripts, noise, and texts that are null, empty or contain no letters. Rows with a null `lang` are
    classified like any other; if no row is labelled, all texts containing a letter are kept. Long texts are not
    truncated, duplicate rows get the same result, and a text tied between two known languages is kept.
    """
    use_small_batches(spark)
    return language_id.filter_identified_languages(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Among rows with the same id, the one whose text sorts first is kept. Rows with no words or a null id are not
    clustered and are kept. Only candidate duplicates are shuffled.
    """
    use_small_batches(spark)
    dedup_results = minmax_hash.find_near_duplicates(docs).dropna(subset="doc_id")
    id_stats = dedup_results.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(
        id_stats.filter(~col("kept") | (col("rows") > 1)), "duplicate-ids"
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    rows = might_match(duplicate_ids.select("doc_id"), rows, "flagged")
    is_candidate = col("flagged") & col("doc_id").isNotNull()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    deduplicated = rows.filter(is_candidate).join(
        duplicate_ids.filter(~col("kept")), "doc_id", "left_anti"
    )
    deduplicated = deduplicated.withColumn("place", row_number).filter(
        col("place") == 1
    )
    return (
        rows.filter(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 50 or more words, and recompute `n_chars` if present.

    Documents left with no words are dropped, including those that started with none. Long texts are not truncated.
    Rows with the same id and text count as one document and get the same result.
    """
    use_small_batches(spark)
    cleaned = substring_dedup.remove_repeated_passages(docs, spans=None).filter(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece: its token `ids`, their checksum, and its position in a 4,096-token sequence.

    Only documents longer than a sequence are split. A null or empty text yields just the end token, and duplicate
    rows are packed once per occurrence. Pieces of equal length are packed in id order. Other columns are dropped.
    """
    use_small_batches(spark)
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces with their tokens.

    Each stage is checkpointed to Parquet. If an `output` directory is given, the cleaned texts are written there as
    `documents.parquet` and the assembled training sequences as `sequences.parquet`. Fails if either already exists.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark, "corpus")
    *cleaning_stages, (_, packing_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    if output:
        docs.write.parquet(f"{output}/documents.parquet")
    pieces = checkpoint.save(packing_stage(spark, docs, sf_dir))
    if output:
        packing.assemble_sequences(pieces).write.parquet(f"{output}/sequences.parquet")
    return pieces
