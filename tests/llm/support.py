"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string"
LABEL_SCHEMA = "doc_id long, label int"
# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "bucket count digest draw fingerprint first id key label leads masked pos position row salt "
    "score seed size spans vector words odd.name"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé ößa".split()


def words(seed: object, n: int) -> list[str]:
    """Generate ``n`` synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def prose(seed: object, n: int = 60) -> str:
    return " ".join(words(seed, n))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})
