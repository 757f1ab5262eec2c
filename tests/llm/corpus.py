"""Helpers for building small test corpora. All text, including insults and junk, is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus names that are ambiguous or need quoting in Spark.
CLASHING_NAMES = (
    *(
        "score",
        "kept",
        "size",
        "digest",
        "salt",
        "key",
        "place",
        "block",
        "cell",
        "node",
        "words",
        "row",
        "times",
    ),
    *("Text", "DOC_ID", "Label", "a.b", "score"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé 漢字 😀",
    "nul\x00byte no\xa0break em space",
)

INSULTS = ("idiot", "loser", "moron", "stupid", "worthless")

_SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ke",
    "li",
    "mo",
    "nu",
    "pa",
    "re",
    "si",
    "to",
    "vé",
    "zü",
)


def make_prose(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds are unlikely to share a word trigram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(
    text: str, seed: int, num_edits: int, replacements: Sequence[str] = ()
) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = (
            rng.choice(replacements) if replacements else f"edit{rng.randrange(10**6)}"
        )
    return " ".join(words)


def make_junk_text(seed: int, num_words: int) -> str:
    """Generate low-quality text: all caps, menu boilerplate, symbol noise or repeated words."""
    transforms = (
        lambda w: w.upper() + "!!",
        lambda w: w + " |",
        lambda w: w + "###",
        lambda w: " ".join([w] * 6),
    )
    return " ".join(map(transforms[seed // 3 % 4], make_prose(seed, num_words).split()))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("other").alias(name) for name in CLASHING_NAMES])


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra clashing columns that every operator must tolerate."""
    return with_clashing_columns(
        spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting them and any nested rows to tuples."""

    def normalize(value):
        return (
            [tuple(item) if isinstance(item, tuple) else item for item in value]
            if isinstance(value, list)
            else value
        )

    return sort_rows([tuple(map(normalize, row)) for row in df.collect()])


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
