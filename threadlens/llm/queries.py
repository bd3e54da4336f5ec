"""Queries that apply each operator to a full table in a corpus directory: `documents`, `pages` or `embeddings`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from threadlens.llm import (
    collocations,
    html_extraction,
    language_id,
    minmax_hash,
    neighbours,
    packing,
    sanitisation,
    sentence_pieces,
    spot_signatures,
    substring_dedup,
    suffix_tree,
    token_counts,
)
from threadlens.llm.identifiers import DETECTORS
from threadlens.llm.sessions import create_low_footprint_session, rebind_to_session
from threadlens.llm.word_memo import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 2048

# Reference implementation of `top_collocations` in DuckDB SQL, using brute-force n-gram counts.
TOP_COLLOCATIONS_SQL = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
        FROM documents, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS split(piece)
    ), totals AS (
        SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
    ), counts AS (
        SELECT lang, words[first:first + size - 1] AS words, count(*) AS f
        FROM pieces, range(1, 6) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS firsts(first)
        GROUP BY ALL HAVING f >= 100
    ), nested AS (
        SELECT lang, words[first:first + size - 1] AS words, max(f) AS f
        FROM counts, unnest(range(2, len(words))) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS s(first)
        GROUP BY ALL
    ), cuts AS (
        SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut
        FROM counts ANTI JOIN nested USING (lang, words, f)
    ), scored AS (
        SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
               (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts JOIN totals USING (lang)
        JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
        JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document hashes to `fold` out of `num_folds` deterministic folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% word-bigram similarity and flag the one to keep in each cluster."""
    docs = read_table(create_low_footprint_session(spark), sf_dir, "documents")
    return rebind_to_session(
        spark, minmax_hash.find_near_duplicates(docs, shingle_words=2)
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree model, holding out 20% from training."""
    docs = read_table(create_low_footprint_session(spark), sf_dir, "documents")
    held_out = in_fold(1, 5)
    tree = suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(tree.tokens).cast("long").alias("train_tokens")
    scored = rebind_to_session(spark, suffix_tree.score_texts(docs, tree)).withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, ads and other boilerplate."""
    extracted = html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def spot_signature_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking pairs that share 80% of their spot signatures."""
    return spot_signatures.cluster_by_signatures(read_table(spark, sf_dir, "documents"))


def piece_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents")
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode_texts(docs, model_path, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 2,048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(docs, tokenizer_path).withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first. Return the cleaned text and removed spans."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0)
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations per language among 2- to 5-grams that occur at least 100 times."""
    return rebind_to_session(
        spark,
        collocations.find_collocations(
            read_table(create_low_footprint_session(spark), sf_dir, "documents")
        ),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's personal identifiers by kind and list the spans of identifiers and disclosing terms."""
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitisation.sanitise(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
