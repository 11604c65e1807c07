"""Helpers for building small corpora. All text and URLs here and in these tests are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.build import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "doc",
    "tag",
    "digest",
    "size",
    "slot",
    "key",
    "block",
    "count",
    "_salt",
    "a.b",
)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_df_with_colliding_columns(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame and add `COLLIDING_COLUMNS`, each holding its own name as a literal."""
    return make_df(spark, schema, rows).select(
        "*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS)
    )


def check_and_drop_colliding_columns(df: DataFrame) -> list[dict]:
    """Assert that `COLLIDING_COLUMNS` are unchanged and return the rows without them."""
    rows = df.toArrow().to_pylist()
    for row in rows:
        assert [row.pop(name) for name in COLLIDING_COLUMNS] == list(COLLIDING_COLUMNS)
    return rows
