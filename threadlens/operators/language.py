"""Derive lemma and lexicon entries, and find corpus words missing from those tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    left,
    length,
    lit,
    log,
    log2,
    min_by,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from threadlens.functions.text import split_words
from threadlens.operators.evaluation import get_ground_truth
from threadlens.operators.features import with_clean_text
from threadlens.operators.tokens import MIN_LENGTH
from threadlens.scratch import materialize

# WordNet's noun suffix rules, mapping each plural suffix to its singular suffix.
NOUN_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def build_noun_lemmas(nouns: DataFrame, irregular: DataFrame) -> DataFrame:
    """Map each inflected `form` to its `lemma`, given known nouns (`lemma`) and irregular plurals (`form`, `lemma`).

    The candidate lemmas are the form itself and its irregular singulars or, if it has none, the singulars
    from the regular suffix rules. The shortest candidate that is a known noun is selected.
    """
    lemma = col("lemma")

    def pluralize(plural_suffix: str, singular_suffix: str) -> Column:
        stem = left(lemma, length(lemma) - len(singular_suffix))
        return when(lemma.endswith(singular_suffix), concat(stem, lit(plural_suffix)))

    plurals = array_compact(
        array(*(pluralize(*suffixes) for suffixes in NOUN_ENDINGS.items()))
    )
    regular = nouns.select(explode(plurals).alias("form"), lemma).join(
        irregular, "form", "left_anti"
    )
    return (
        regular.unionByName(irregular.join(nouns, "lemma", "left_semi"))
        .unionByName(nouns.select(lemma.alias("form"), lemma))
        .groupBy("form")
        .agg(
            min_by(lemma, struct(length(lemma), lemma != col("form"), lemma)).alias(
                "lemma"
            )
        )
        .filter(col("form") != lemma)
    )


def unlisted_plurals(
    texts: DataFrame, clean_text_col: str, lemmas: DataFrame
) -> DataFrame:
    """Find likely regular plurals of other corpus words that are missing from the `form` column of `lemmas`.

    Each result includes its candidate `lemma` and its `occurrences`. Until a plural is added to the table,
    it competes with its singular in keyword rankings.
    """
    words = texts.select(
        explode(split_words(col(clean_text_col))).alias("form")
    ).filter(length("form") >= MIN_LENGTH)
    word_counts = materialize(
        words.groupBy("form").agg(count("*").alias("occurrences")), "word-counts"
    )
    candidates = build_noun_lemmas(
        word_counts.select(col("form").alias("lemma")), irregular=lemmas.limit(0)
    )
    return candidates.join(word_counts, "form").join(lemmas, "form", "left_anti")


def find_lexicon_gaps(
    posts: DataFrame,
    hand_labels: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    false_discovery_rate: float = 0.1,
    min_posts: int = 10,
) -> DataFrame:
    """Find words outside the lexicon and stop words that are associated with a hand label, such as community slang.

    Only posts labelled positive or negative are used. `evidence` is the signed square root of the likelihood-ratio
    statistic for a word's proportion of positive posts, and reads like a z-score. `chance` is the Chernoff upper
    bound on its p-value, which also holds for rare words. Words in at least `min_posts` of those posts are tested,
    and results are filtered so that the expected proportion of false discoveries is at most `false_discovery_rate`.
    """
    is_positive = col("actual") == "positive"
    pos_count = col("positive_posts")
    neg_count = col("negative_posts")
    labelled = posts.join(
        get_ground_truth(hand_labels).filter(col("actual") != "neutral"), "id"
    )
    base_rate = col("usual_share")
    post_count = pos_count + neg_count

    def divergence_term(observed: Column, expected_rate: Column) -> Column:
        return when(
            observed > 0,
            observed * log(try_divide(observed, post_count * expected_rate)),
        ).otherwise(0.0)

    divergence = greatest(
        divergence_term(pos_count, base_rate)
        + divergence_term(neg_count, 1 - base_rate),
        lit(0.0),
    )
    z_score = signum(pos_count - post_count * base_rate) * sqrt(2 * divergence)
    test_results = (
        with_clean_text(labelled)
        .withColumn(
            "token", explode(array_distinct(split_words(col("full_clean_text"))))
        )
        .groupBy("token")
        .agg(
            count_if(is_positive).alias("positive_posts"),
            count_if(~is_positive).alias("negative_posts"),
        )
        .filter(post_count >= min_posts)
        .join(
            lexicon.select("token").union(stopwords.select("word")),
            "token",
            "left_anti",
        )
        .withColumn("usual_share", labelled.agg(avg(is_positive.cast("int"))).scalar())
        .withColumns({"evidence": z_score, "chance": 2 * exp(-divergence)})
    )
    return _apply_benjamini_hochberg(
        materialize(test_results.drop("usual_share"), "tested-words"),
        false_discovery_rate,
    )


def _apply_benjamini_hochberg(test_results: DataFrame, fdr: float) -> DataFrame:
    """Apply Benjamini-Hochberg: keep the largest set of k tests with `chance` at most `fdr` * k / total tests.

    P-values are grouped into narrow log-scale buckets so that only a few hundred bucket counts need sorting.
    """
    bucket = floor(8 * log2(greatest("chance", lit(1e-30)))).alias("step")
    buckets = test_results.groupBy(bucket).agg(
        count("*").alias("tests"), F.max("chance").alias("chance")
    )
    cumulative_share = F.sum("tests").over(Window.orderBy("step")) / F.sum(
        "tests"
    ).over(Window.partitionBy())
    significant = buckets.withColumn("allowed", fdr * cumulative_share).filter(
        col("chance") <= col("allowed")
    )
    return test_results.filter(
        col("chance") <= significant.agg(F.max("chance")).scalar()
    )
