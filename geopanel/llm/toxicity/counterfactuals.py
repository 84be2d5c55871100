"""Generate counterfactual sentence pairs by swapping identity terms."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.ranking import top_k_per_key

# Lowercase identity terms. Terms within a tuple can be substituted for each other.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("bisexual", "gay", "heterosexual", "lesbian", "queer", "straight", "transgender"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("he", "she"),
)
# Cap on the sentences sampled per term, so that frequent terms do not dominate rare ones.
SENTENCES_PER_TERM = 100


def swap_identities(
    examples: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    sentences_per_term: int = SENTENCES_PER_TERM,
) -> DataFrame:
    """Pair each sampled ``sentence`` containing a term with a ``swapped`` copy per replacement."""
    swaps = [
        {"term": term, "pattern": rf"(?U)\b{re.escape(term)}\b", "other": replacement}
        for group in identity_terms
        for term in group
        for replacement in group
        if replacement != term
    ]
    schema = pa.schema(dict.fromkeys(["term", "pattern", "other"], pa.string()))
    replacements = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(swaps, schema)
    )
    term_pattern = "|".join(sorted({re.escape(swap["term"]) for swap in swaps}))
    terms = F.regexp_extract_all("sentence", F.lit(rf"(?U)\b(?:{term_pattern})\b"), 0)
    mentions = (
        examples.select(
            F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence")
        )
        .select("sentence", F.explode(F.array_distinct(terms)).alias("term"))
        .distinct()
    )
    sampled = top_k_per_key(
        mentions, ["term"], [F.xxhash64("sentence")], sentences_per_term
    )
    swapped = F.regexp_replace("sentence", F.col("pattern"), F.col("other")).alias(
        "swapped"
    )
    return sampled.join(F.broadcast(replacements), "term").select("sentence", swapped)
