"""Predefined queries that each run one operator, with its defaults, on a full standard table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    line_dedup,
    secret_scan,
    simhash,
    toxicity,
    vector_search,
    warc,
)
from docflock.storage import files
from docflock.storage.scratch import make_scratch_path

_SMALL_FILE_BYTES = 2**26


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table.

    A single small file would be read by one task, so it is repartitioned across all cores.
    """
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        files.get_size_in_bytes(spark, f"{folder}/documents.parquet")
        <= _SMALL_FILE_BYTES
    )
    return (
        docs.repartition(parallelism)
        if is_small and len(docs.inputFiles()) == 1
        else docs
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each license statement with its offsets and its differences from the template."""
    return licenses.scan_licenses(read_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item and its overlap."""
    return decontamination.find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = read_documents(spark, folder)
    return line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity on the scale of ``toxic`` grades in ``labels``."""
    docs = read_documents(spark, folder)
    model = toxicity.fit_severity_model(
        docs, read_table(spark, folder, "labels"), "toxic"
    )
    return toxicity.score_severity(docs, model)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a hash of pattern-matched spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    pattern_kinds = [rule.kind for rule in secret_scan.PATTERN_RULES]
    return secret_scan.scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches for every 100th embedding, with components quantized to 1/1024."""

    def quantize(component: Column) -> Column:
        return F.when(
            vector_search.is_finite(component), F.floor(1024 * component.cast("double"))
        )

    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return vector_search.search(vector_search.build_vector_file(vectors), queries, k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC to the shared scratch directory and read back the record metadata."""
    path = make_scratch_path(spark, "archive")
    warc.write_warc(read_table(spark, folder, "pages"), path)
    return warc.read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_documents(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = language.fit_language_model(docs.filter(fold != 0))
    return language.identify_languages(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(spark)
    encoded = bpe.encode(read_documents(spark, folder), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        "ids",
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )
