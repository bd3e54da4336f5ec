"""Build the taxonomy, lexicon, stop-word and lemma tables from their usual text file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    explode,
    from_json,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    split,
    trim,
)

from threadlens import schemas
from threadlens.functions.sentiment import DEGREE_INCREMENT, NEGATION_FACTOR
from threadlens.operators.language import build_noun_lemmas

# English words that modify sentiment in the VADER rules (Hutto and Gilbert 2014). Valence lexicons don't list them.
INTENSIFIERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously entirely
    especially exceptionally extremely fabulously flippin flipping frickin fricking friggin frigging fucking
    fully greatly hella highly hugely incredibly intensely majorly more most particularly purely quite
    really remarkably so substantially thoroughly totally tremendously uber unbelievably unusually utterly very
""".split()
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely slightly
    somewhat sort-of sorta sortof
""".split()
NEGATORS = """
    ain't aint aren't arent can't cannot cant couldn't couldnt daren't darent despite didn't didnt doesn't
    doesnt don't dont hadn't hadnt hasn't hasnt haven't havent isn't isnt mightn't mightnt mustn't mustnt
    needn't neednt neither never none nope nor not nothing nowhere oughtn't oughtnt rarely seldom shan't shant
    shouldn't shouldnt uh-uh uhuh wasn't wasnt weren't werent without won't wont wouldn't wouldnt
""".split()


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Read a `taxonomy` table from a JSON object that maps categories to subreddits, preserving their order."""
    category_map = from_json(
        "value", "map<string, array<string>>", {"mode": "FAILFAST"}
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(
            posexplode(category_map).alias("category_ord", "category", "subreddits")
        )
        .select("*", posexplode("subreddits").alias("subreddit_ord", "subreddit"))
        .withColumns(
            {name: col(name) + 1 for name in ("category_ord", "subreddit_ord")}
        )
        .select(*schemas.TABLES["taxonomy"])
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a `lexicon` table from tab-separated lines that start with a token and its valence.

    Duplicate tokens get their mean valence. Built-in English degree words and negators are added. On conflict,
    degree words take precedence over the file's entries, which take precedence over negators.
    """
    fields = split("value", "\t")
    sentiment_tokens = (
        spark.read.text(path)
        .groupBy(fields[0].alias("token"))
        .agg(
            lit("sentiment").alias("kind"),
            avg(get(fields, 1).try_cast("double")).alias("valence"),
        )
        .filter(col("valence").isNotNull() & (col("token") == lower("token")))
    )
    modifiers = spark.createDataFrame(
        [(word, "degree", DEGREE_INCREMENT) for word in INTENSIFIERS]
        + [(word, "degree", -DEGREE_INCREMENT) for word in DAMPENERS]
        + [(word, "negator", NEGATION_FACTOR) for word in NEGATORS],
        sentiment_tokens.schema,
    )
    precedence = array_position(lit(["degree", "sentiment", "negator"]), col("kind"))
    return (
        sentiment_tokens.union(modifiers)
        .groupBy("token")
        .agg(
            min_by("kind", precedence).alias("kind"),
            min_by("valence", precedence)
            .cast(schemas.TABLES["lexicon"]["valence"])
            .alias("valence"),
        )
    )


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a `stopwords` table from a file with one word per line."""
    words = spark.read.text(path).select(lower(trim("value")).alias("word"))
    return words.filter(col("word") != "").distinct()


def read_wordnet_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Read a `lemmas` table from `index.noun` and `noun.exc` in a WordNet dictionary folder."""
    fields = split("value", " ")
    nouns = spark.read.text(f"{folder}/index.noun").select(fields[0].alias("lemma"))
    irregular_forms = spark.read.text(f"{folder}/noun.exc").select(
        fields[0].alias("form"),
        explode(F.slice(fields, 2, size(fields))).alias("lemma"),
    )
    return build_noun_lemmas(
        nouns.filter(col("lemma").rlike(r"^\p{L}+$")), irregular_forms
    )
