"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve their input columns. Every stage processes full texts of any
length, tolerates extra columns, and returns an empty DataFrame for empty input.
"""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import cli, storage
from geopanel.llm.batches import limit_batch_bytes
from geopanel.llm.decontamination import drop_contaminated
from geopanel.llm.packing import tokenize_and_split, pack_pieces
from geopanel.llm.pii.detection import fit_span_model, mask_pii
from geopanel.llm.simhash import drop_near_duplicates
from geopanel.llm.stored_stages import materialize_stage
from geopanel.llm.tables import Corpus
from geopanel.llm.tokenization import default_vocabulary_path
from geopanel.llm.toxicity.classifier import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus labels.

    All rows are kept if there are no labels. Null and empty texts are scored as short texts with no
    in-vocabulary words. Duplicate rows get the same result, rows scoring exactly at the threshold
    are dropped, and nulls in other columns have no effect.
    """
    limit_batch_bytes(spark)
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity(corpus.documents(), corpus.training_labels("toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Null and empty texts form one cluster.

    Rows with the same id and text are deduplicated, different texts that share an id are evaluated
    independently, and rows with a null id are always kept.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item by five words or by half of their own words.

    Null and empty texts are kept. Rows are evaluated by text, regardless of null or duplicate ids.
    """
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII without dropping rows, and recompute ``n_chars`` for modified texts.

    Null and empty texts are unchanged, duplicate rows are masked identically, and overlapping spans
    are merged into one placeholder. Nulls in other columns have no effect.
    """
    limit_batch_bytes(spark)
    return mask_pii(docs, fit_span_model(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids, their checksum and its position in a sequence.

    A null or empty text yields one piece containing the separator token. Duplicate rows and null
    ids are packed normally. Other columns are dropped.
    """
    limit_batch_bytes(spark)
    return pack_pieces(tokenize_and_split(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage is written as Parquet under its name in ``output`` (default: a new shared directory)
    and read back by the next stage. A rerun with the same ``output`` reuses a completed stage if
    its input files are unchanged, and recomputes it otherwise. Nothing is overwritten.
    """
    output_dir = storage.resolve_output_folder(spark, output)
    corpus = Corpus(spark, sf_dir)
    docs = corpus.documents()
    path = corpus.path("documents")
    for name, stage in STAGES:
        input_paths = [path, *_extra_input_paths(corpus, name)]
        build = partial(stage, spark, docs, sf_dir)
        path = materialize_stage(
            spark, storage.child_path(output_dir, name), input_paths, build
        )
        docs = spark.read.parquet(path)
    return docs


def _extra_input_paths(corpus: Corpus, stage_name: str) -> list[str]:
    """Return the paths a stage reads in addition to the previous stage's output."""
    if stage_name == "packing":
        return [f"file:{Path(default_vocabulary_path()).absolute()}"]
    tables_by_stage = {"toxicity": ["labels"], "decontamination": ["benchmark"]}
    return [corpus.path(table) for table in tables_by_stage.get(stage_name, [])]


if __name__ == "__main__":
    cli.main(queries={"run": run})
