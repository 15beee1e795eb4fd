"""Statistics on unhashed terms, for choosing a vector width and interpreting vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.text import is_stop_word
from docflock.functions.vectors import quantize_for_ranking
from docflock.operators.features import (
    hashed_tf,
    explode_terms,
    tokenize,
    get_active_buckets,
    tokenize_documents,
)
from docflock.operators.ranking import top_rows
from docflock.operators.sizing import (
    get_broadcast_limit,
    join_lookup,
    override_split_size,
    store_splittable,
    estimate_num_partitions,
)
from docflock.storage.scratch import materialize, make_scratch_path

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_PRECISION = 14

# Estimated size of a term and its document frequency in a broadcast table.
_TERM_BYTES = 128


def compute_hash_collisions(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute term counts, the most frequent term and its share for each width and hash bucket.

    Terms are aggregated first, so each distinct term is hashed once per width.
    """
    terms = (
        explode_terms(documents)
        .groupBy("term")
        .count()
        .withColumn("terms", F.array("term"))
    )
    bucket_structs = []
    for width in sorted(set(widths)):
        terms = hashed_tf(terms, width, f"counts_{width}")
        bucket = get_active_buckets(f"counts_{width}")[0]
        bucket_structs.append(
            F.struct(F.lit(width).alias("width"), bucket.alias("bucket"))
        )
    count = F.col("count")
    return (
        terms.select("term", "count", F.inline(F.array(*bucket_structs)))
        .groupBy("width", "bucket")
        .agg(
            F.count("*").alias("n_distinct"),
            F.sum(count).alias("n_occurrences"),
            F.min_by("term", F.struct(-count, "term")).alias("top_term"),
            (F.max(count) / F.sum(count)).alias("top_share"),
        )
    )


def _with_word_counts(documents: DataFrame) -> DataFrame:
    """Replace ``content`` with ``words``, an array of (term, count), without a shuffle."""
    run_ends_sql = "filter(transform(sorted, (_, i) -> i), i -> NOT sorted[i] <=> get(sorted, i + 1))"
    count_sql = "last - coalesce(get(ends, n - 1), -1)"
    words_sql = f"transform(ends, (last, n) -> struct(sorted[last] AS term, {count_sql} AS count))"
    return (
        tokenize_documents(documents)
        .withColumn("sorted", F.sort_array(F.array_remove("terms", "")))
        .withColumn("ends", F.expr(run_ends_sql))
        .withColumn("words", F.expr(words_sql))
        .drop("terms", "sorted", "ends")
    )


def keywords(documents: DataFrame, identity: str, count: int = 3) -> DataFrame:
    """Return each document's top terms by unhashed TF-IDF, as (``identity``, rank, term, score).

    The most frequent terms are broadcast and ranked within their document's partition. Only terms
    that do not fit in the broadcast need a shuffle join with their document frequencies. Tasks are
    sized by word count, because the size on disk is a poor estimate of the exploded size.
    """
    spark = documents.sparkSession
    path = make_scratch_path(spark, "words")
    documents = store_splittable(
        _with_word_counts(documents.select(identity, "content")), path
    )
    term_counts = documents.select(identity, F.inline("words"))
    doc_freqs = materialize(
        term_counts.groupBy("term").agg(F.count("*").alias("doc_freq")), "terms"
    )
    rare_cutoff, n_rows, n_rare_rows = _compute_rare_term_cutoff(
        doc_freqs, get_broadcast_limit(spark) // _TERM_BYTES
    )
    is_rare = F.col("doc_freq") <= rare_cutoff
    n_documents = documents.count()
    common_terms = F.broadcast(doc_freqs.filter(~is_rare))
    score = (F.col("count") * F.ln((n_documents + 1) / (F.col("doc_freq") + 1))).alias(
        "score"
    )

    def select_top_terms(scored: DataFrame) -> DataFrame:
        ranked = top_rows(
            scored, [identity], [quantize_for_ranking("score").desc(), "term"], count
        )
        return ranked.select(identity, "rank", "term", "score")

    with override_split_size(spark, path, n_rows):
        ranked = select_top_terms(
            term_counts.join(common_terms, "term").select(identity, "term", score)
        )
        ranked = materialize(ranked, "keywords")
    if not n_rare_rows:
        return ranked
    rare_counts = term_counts.join(common_terms, "term", "left_anti")
    rare_counts = join_lookup(
        rare_counts, doc_freqs.filter(is_rare), ["term"], "doc_freq", [identity]
    )
    candidates = ranked.drop("rank").union(rare_counts.select(identity, "term", score))
    n_candidates = min(n_rows, count * n_documents + n_rare_rows)
    return select_top_terms(
        candidates.repartition(estimate_num_partitions(spark, n_candidates), identity)
    )


def _compute_rare_term_cutoff(
    doc_freqs: DataFrame, max_terms: int
) -> tuple[int, int, int]:
    """Find the ``doc_freq`` cutoff that at most ``max_terms`` terms exceed.

    Returns the cutoff, the sum of ``doc_freq`` over all terms, and its sum over the rare terms
    (those at or below the cutoff). The histogram is small enough to collect: the number of distinct
    frequencies is at most about the square root of twice their sum.
    """
    rare_cutoff = n_terms = n_rows = n_rare_rows = 0
    for doc_freq, term_count in sorted(
        doc_freqs.groupBy("doc_freq").count().collect(), reverse=True
    ):
        n_terms = n_terms + term_count
        n_rows = n_rows + term_count * doc_freq
        if n_terms > max_terms:
            rare_cutoff = max(rare_cutoff, doc_freq)
            n_rare_rows = n_rare_rows + term_count * doc_freq
    return rare_cutoff, n_rows, n_rare_rows


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Count posts and words per site, and estimate the site and corpus vocabulary sizes.

    The text is scanned once. The corpus estimate comes from the union of the per-site HyperLogLog
    sketches.
    """
    exploded_tokens = F.posexplode_outer("tokens").alias("place", "token")
    token_rows = tokenize(documents).select("site", exploded_tokens)
    words = token_rows.withColumn(
        "word", F.when(~is_stop_word("token"), F.nullif("token", F.lit("")))
    )
    site_stats = materialize(
        words.groupBy("site").agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_posts"),
            F.count("word").alias("n_occurrences"),
            F.hll_sketch_agg("word", _SKETCH_PRECISION).alias("sketch"),
        ),
        "sketches",
    )
    corpus_terms = site_stats.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).scalar()
    estimates = {
        "site_terms": F.hll_sketch_estimate("sketch"),
        "corpus_terms": corpus_terms,
    }
    return site_stats.withColumns(estimates).drop("sketch")
