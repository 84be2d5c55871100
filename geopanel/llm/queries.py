"""Queries that run each corpus operator on its full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import decontamination, packing, quality, sharding, simhash
from geopanel.llm.html import extraction, learning
from geopanel.llm.minhash.groups import find_similar_groups
from geopanel.llm.minhash.shingles import Similarity
from geopanel.llm.neighbours.index import build_index
from geopanel.llm.neighbours.search import nearest_neighbours
from geopanel.llm.pii import detection
from geopanel.llm.pii.kinds import BASE_ENTITY_TYPES
from geopanel.llm.tables import Corpus, is_held_out
from geopanel.llm.toxicity import classifier
from geopanel.llm.warc.reader import read_archives
from geopanel.llm.warc.writer import write_archives
from geopanel.storage import child_path, resolve_output_folder


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages with article markup."""
    pages = Corpus(spark, folder).pages()
    weights = learning.fit_weights(learning.label_by_markup(pages))
    extracted_df = extraction.with_main_text(pages, weights)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Match documents to benchmark items by shared passages, allowing for word substitutions.

    Items that share a passage form an ``item_class``. The first document matching a class gets one
    row per item; each later document gets a single row with the lowest ``item_id``.
    """
    corpus = Corpus(spark, folder)
    return decontamination.find_overlaps(
        corpus.documents(), corpus.benchmark()
    ).as_one_table()


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of base spans.

    Base spans are the rule-based matches. The digest shows whether they changed between runs.
    """
    documents = Corpus(spark, folder).documents()
    spans_df = detection.with_pii_spans(documents, detection.fit_span_model(documents))
    count_columns = (
        F.expr(
            f"bigint(size(filter(spans, span -> span.kind = '{entity_type.name}'))) AS n_{entity_type.name}"
        )
        for entity_type in BASE_ENTITY_TYPES
    )
    base_spans = F.filter("spans", lambda span: span.is_base)
    return spans_df.select(
        "doc_id",
        *count_columns,
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``archives``, then read back and list the records."""
    archives_path = child_path(resolve_output_folder(spark, output), "archives")
    write_archives(Corpus(spark, folder).pages(), archives_path)
    # Compute size and digest from the payload. Revisit records have none, so use their headers.
    is_revisit = "headers['warc-type'] = 'revisit'"
    declared_bytes = "bigint(headers['warc-payload-length'])"
    declared_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return read_archives(spark, archives_path).selectExpr(
        "bigint(headers['warc-page-id']) AS page_id",
        f"if({is_revisit}, {declared_bytes}, length(payload)) AS payload_bytes",
        f"if({is_revisit}, {declared_digest}, sha2(payload, 256)) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['warc-refers-to-page-id']) AS refers_to",
    )


def document_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one.

    The ``law`` column records this balancing policy as ``rows``. Assignments also depend on other
    documents, so ``grown_shard`` cannot be derived from the id and is null. ``size`` is the text
    length in bytes plus 8 for the id.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    summaries = (
        Corpus(spark, folder)
        .documents()
        .select(
            "doc_id",
            (F.length(text_bytes).cast("bigint") + 8).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.lit("rows").alias("law"),
        )
    )
    sharded_df = sharding.assign_shards(summaries, n_shards, slack=0.0)
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = classifier.THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    corpus = Corpus(spark, folder)
    documents = corpus.documents()
    model = classifier.fit_toxicity(documents, corpus.training_labels("toxic"))
    return _select_predictions(classifier.with_toxicity(documents, model), threshold)


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for quality, using a model trained without the held-out labels."""
    corpus = Corpus(spark, folder)
    documents = corpus.documents()
    model = quality.fit_quality(documents, corpus.training_labels("quality"))
    return _select_predictions(quality.with_quality(documents, model), threshold)


def simhash_groups(
    spark: SparkSession,
    folder: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    documents = Corpus(spark, folder).documents()
    groups = simhash.find_near_duplicate_groups(documents, shingle_words, max_distance)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, folder: str, capacity: int = packing.CAPACITY
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = packing.tokenize_and_split(
        Corpus(spark, folder).documents(), capacity=capacity
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for ids divisible by ``query_every``."""
    embeddings = Corpus(spark, folder).embeddings()
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return nearest_neighbours(build_index(embeddings), queries, k)


def minhash_groups(
    spark: SparkSession, folder: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents by shingle similarity and flag the ones to keep."""
    return find_similar_groups(
        Corpus(spark, folder).documents(), Similarity(shingle_words, percent)
    )


def _format_spans(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted_spans, ",")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
