"""Byte-level BPE encoding and decoding using a lookup table of the corpus's distinct words.

Spark pre-tokenizes the texts into words. BPE merges run once per distinct word, and the token ids
are joined back to the word positions. Frequent words would skew a shuffle join, so they are
broadcast and looked up per Arrow batch. The few occurrences of rare words are shuffled, sorted by
word and then encoded. To reduce shuffle size, each document is shuffled as a compressed list of
its frequent words' ranks.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from docflock.llm.batches import (
    slice_by_bytes,
    slice_by_size,
    with_memory_release,
    utf8_bytes,
)
from docflock.llm.documents import (
    with_row_key,
    materialize_and_release_shuffle,
    limit_arrow_batch_size,
)
from docflock.llm.expressions import quoted_col
from docflock.operators.sizing import get_broadcast_limit
from docflock.storage import files

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer regex, with one addition: a character missing from the JVM's Unicode
# tables extends the word to the next whitespace, and the tokenizer splits it further.
WORD_PATTERN = (
    r"(?U)(?:'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}\p{Cn}]+|(?=\p{Cn})))"
    r"(?:\p{Cn}\S*)?|\s+(?!\S)|\s+"
)

# Words with fewer occurrences than this are cheaper to shuffle than to broadcast.
_MIN_BROADCAST_COUNT = 4

# Per-task batch sizes for word lookup, rank decompression and document reassembly.
_LOOKUP_WORDS = 2**21
_RANK_BYTES = 2**18
_GATHER_ROWS = 2**13

_TOKEN_IDS_TYPE = ArrayType(IntegerType())
_WORDS_TYPE = ArrayType(StringType())


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, stored as a JSON ``definition`` in the ``tokenizers`` format."""

    definition: str
    special_tokens: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``.

        Truncation and padding are disabled. Raises ``ValueError`` if the tokenizer cannot encode
        each word independently.
        """
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_FILE}"
        )
        spec = json.loads(files.read_text(spark, path)) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        if (
            spec["model"].get("type") != "BPE"
            or spec["model"].get("dropout")
            or spec.get("normalizer")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        return cls(json.dumps(spec), tuple(token["content"] for token in added_tokens))

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table mapping each token ``id`` to its bytes (``piece``)."""
        # The vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = [byte for byte in range(256) if byte not in printable]
        unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        spec = json.loads(self.definition)
        pieces = {
            token["id"]: token["content"].encode()
            for token in spec.get("added_tokens", [])
        }
        for token, token_id in spec["model"]["vocab"].items():
            if token_id not in pieces:
                pieces[token_id] = token.translate(unicode_to_byte).encode("latin-1")
        table = pa.table(
            {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
        )
        return materialize_and_release_shuffle(
            spark.createDataFrame(table).coalesce(1), "pieces"
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize ``docs``, returning ``doc_id``, ``ids`` and ``packed_ids`` for each input row.

    ``packed_ids`` holds the same ids as little-endian uint32, the format used by training shards.
    No special tokens are added, but any that appear literally in a text are encoded. Null and
    empty texts produce no ids.
    """
    limit_arrow_batch_size(docs.sparkSession)
    words = _pretokenize(F.col("text"), vocabulary).alias("words")
    pretokenized_df = with_row_key(docs, id_col, text_col).select("key", words)
    word_table = _BroadcastWordTable(
        build_word_table(pretokenized_df, vocabulary, _MIN_BROADCAST_COUNT)
    )

    schema = (
        StructType([pretokenized_df.schema["key"]])
        .add("ranks", BinaryType())
        .add("rare_words", _WORDS_TYPE)
    )
    ranked_df = pretokenized_df.mapInArrow(
        with_memory_release(word_table.ranks), schema
    ).repartition("key")
    # Reference every column on both sides of the join so that Spark reuses this shuffle exchange.
    rare_words = F.when(F.col("ranks").isNotNull(), F.col("rare_words"))
    rare_ids = F.when(F.size("rare_words") > 0, F.col("rare"))
    rare_words_df = (
        ranked_df.select("key", F.posexplode(rare_words).alias("position", "word"))
        .repartition("word")
        .sortWithinPartitions("word")
    )
    rare_ids_df = (
        _with_token_ids(rare_words_df, vocabulary)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "packed")))["packed"].alias(
                "rare"
            )
        )
    )
    joined_df = ranked_df.join(rare_ids_df.hint("merge"), "key", "left").select(
        F.col("key.id").alias("doc_id"), "ranks", rare_ids.alias("rare")
    )
    schema = (
        StructType([joined_df.schema["doc_id"]])
        .add("ids", _TOKEN_IDS_TYPE)
        .add("packed_ids", BinaryType())
    )
    return joined_df.mapInArrow(with_memory_release(word_table.place_ids), schema)


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col``, replacing any existing column of that name.

    Each row's distinct ids are joined to their pieces, which are then concatenated in token order.
    The piece table is always broadcast, since its size depends only on the vocabulary. Null and
    unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with
    U+FFFD.
    """
    other_cols = [
        name for name in encoded_df.columns if name not in (ids_col, text_col)
    ]
    passthrough_cols = {
        f"carried_{i}": F.array(quoted_col(name)) for i, name in enumerate(other_cols)
    }
    ids = F.coalesce(quoted_col(ids_col).cast(_TOKEN_IDS_TYPE), F.array())
    exploded_df = _explode_arrays(
        encoded_df, id=F.array_distinct(ids), ids=F.array(ids), **passthrough_cols
    )
    joined_df = exploded_df.join(
        F.broadcast(vocabulary.pieces(encoded_df.sparkSession)), "id", "left"
    )
    # Arrow's writer is far slower on a long run of null lists than on empty ones.
    joined_df = joined_df.withColumn("ids", F.coalesce("ids", F.array()))
    schema = (
        joined_df.select(*passthrough_cols, "ids")
        .schema.toNullable()
        .add("text", StringType())
    )
    reassemble = with_memory_release(
        partial(_reassemble_texts, kept=[*passthrough_cols, "ids"])
    )
    return joined_df.mapInArrow(reassemble, schema).toDF(*other_cols, ids_col, text_col)


def build_word_table(
    pretokenized_df: DataFrame, vocabulary: Vocabulary, min_count: int = 1
) -> DataFrame:
    """Return each distinct ``word`` in the ``words`` arrays with its ``count`` and ``packed`` ids.

    Only words with at least ``min_count`` occurrences are included. If those exceed the broadcast
    limit, only the most frequent are kept.
    """
    counts_df = (
        pretokenized_df.select(F.explode_outer("words").alias("word"))
        .groupBy("word")
        .count()
        .dropna()
    )
    counts_df = materialize_and_release_shuffle(
        counts_df.filter(F.col("count") >= min_count), "words"
    )
    return _with_token_ids(counts_df.filter(_fits_broadcast(counts_df)), vocabulary)


def _pretokenize(text: Column, vocabulary: Vocabulary) -> Column:
    def split_words(segment: Column) -> Column:
        return F.regexp_extract_all(segment, F.lit(WORD_PATTERN), 0)

    if not vocabulary.special_tokens:
        return split_words(text)
    longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
    special_pattern = "|".join(
        "".join(rf"\x{{{ord(c):x}}}" for c in token) for token in longest_first
    )
    words_by_segment = F.zip_with(
        F.split(text, special_pattern),
        F.regexp_extract_all(text, F.lit(special_pattern), 0),
        lambda segment, token: F.array_compact(
            F.array_append(split_words(segment), token)
        ),
    )
    return F.when(text.rlike(special_pattern), F.flatten(words_by_segment)).otherwise(
        split_words(text)
    )


def _fits_broadcast(counts_df: DataFrame) -> Column:
    """Return a predicate selecting the most frequent words that fit within the broadcast limit.

    The size estimate assumes the worst case of one token id per byte.
    """
    frequency_bucket = F.floor(4 * F.log2("count"))
    size_estimate = F.sum(64 + 5 * F.octet_length("word").cast("long"))
    remaining_bytes = get_broadcast_limit(counts_df.sparkSession)
    for bucket, bucket_bytes in sorted(
        counts_df.groupBy(frequency_bucket).agg(size_estimate).collect(), reverse=True
    ):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def _explode_arrays(df: DataFrame, **arrays: Column) -> DataFrame:
    """Zip and explode the arrays into one row per ``position``, padding shorter ones with nulls."""
    arrays_df = df.select(*(array.alias(name) for name, array in arrays.items()))
    entries = F.posexplode_outer(F.arrays_zip(*arrays)).alias("position", "entry")
    return arrays_df.select(entries).select("position", "entry.*")


def _with_token_ids(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``packed`` token ids of each ``word``, encoding consecutive duplicates only once."""
    encoder = with_memory_release(
        partial(_encode_words, definition=vocabulary.definition)
    )
    return words_df.mapInArrow(
        encoder, StructType([*words_df.schema]).add("packed", BinaryType())
    )


def _encode_words(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    get_tokenizer = cache(partial(Tokenizer.from_str, definition))

    @lru_cache(maxsize=1)
    def encode_word(word: str) -> bytes:
        ids = get_tokenizer().encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    for batch in batches:
        packed = [encode_word(word) for word in batch["word"].to_pylist()]
        yield batch.append_column("packed", pa.array(packed, pa.binary()))


def _rebatch_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup exploded rows into batches of whole documents, each with its document offsets.

    A broadcast join keeps each document's rows contiguous and in order, which is validated here.
    Relying on that avoids shuffling and sorting every token.
    """

    def concat_with_offsets(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(chunks)
        positions = combined["position"].to_numpy()
        if (
            positions[0] != 0
            or ((np.diff(positions) != 1) & (positions[1:] != 0)).any()
        ):
            raise RuntimeError("the rows of a document arrived out of order")
        return combined, np.append(np.flatnonzero(positions == 0), len(positions))

    buffer, buffered_rows = [], 0
    for batch in batches:
        if (
            buffered_rows >= _GATHER_ROWS
            and (doc_start := pc.index(batch["position"], 0).as_py()) >= 0
        ):
            yield concat_with_offsets([*buffer, batch.slice(0, doc_start)])
            batch = batch.slice(doc_start)
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield concat_with_offsets(buffer)


def _concat_by_document(values: pa.Array, doc_offsets: np.ndarray) -> pa.Array:
    lists = pa.ListArray.from_arrays(
        doc_offsets, values.cast(pa.binary()).fill_null(b"")
    )
    return pc.binary_join(lists, b"")


class _BroadcastWordTable:
    """Broadcast lookup table of frequent words, with the ``mapInArrow`` functions that use it.

    Words are ranked by descending frequency, starting at 1. Rank 0 marks a rare word.
    """

    def __init__(self, words_df: DataFrame):
        sorted_words = words_df.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        sink = pa.BufferOutputStream()
        pq.write_table(sorted_words.drop_columns("count"), sink, compression="zstd")
        self.content = words_df.sparkSession.sparkContext.broadcast(
            sink.getvalue().to_pybytes()
        )

    def ranks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's compressed word ranks and its rare words in order.

        Ranks are split into byte planes before compression, since the high bytes are mostly zero.
        """
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch, doc_offsets, ranks in self._look_up(batches):
            ranks_by_doc = np.split(
                ranks.view(np.uint8).reshape(-1, 4), doc_offsets[1:-1]
            )
            compressed = pa.array(
                [compress(doc_ranks.T.tobytes()) for doc_ranks in ranks_by_doc],
                pa.binary(),
            )
            rare_indices = np.flatnonzero(ranks == 0)
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, doc_offsets),
                batch["words"].flatten().take(rare_indices),
            )
            yield pa.record_batch(
                {"key": batch["key"], "ranks": compressed, "rare_words": rare_words}
            )

    def place_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_ids = self._column("packed")
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in (
            b[row_slice]
            for b in batches
            for row_slice in slice_by_bytes(b["ranks"], _RANK_BYTES)
        ):
            planes = [
                np.frombuffer(decompress(blob), np.uint8)
                for blob in batch["ranks"].to_pylist()
            ]
            doc_offsets = np.cumsum([0, *map(len, planes)]) // 4
            ranks = (
                np.hstack([doc_planes.reshape(4, -1) for doc_planes in planes])
                .T.flatten()
                .view(np.int32)
            )
            rare_ids = batch["rare"].flatten().cast(frequent_ids.type)
            ranks[ranks == 0] = len(frequent_ids) + 1 + np.arange(len(rare_ids))
            packed = _concat_by_document(
                pa.concat_arrays([frequent_ids, rare_ids]).take(ranks - 1), doc_offsets
            )
            data, byte_offsets = utf8_bytes(packed)
            ids = pa.ListArray.from_arrays(byte_offsets // 4, data.view("<i4"))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "packed_ids": packed}
            )

    def _column(self, name: str) -> pa.Array:
        parquet_file = pq.ParquetFile(pa.BufferReader(self.content.value))
        return parquet_file.read([name], use_threads=False)[name].combine_chunks()

    def _look_up(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield sub-batches of documents with each document's word offset and each word's rank."""
        frequent_words = self._column("word")
        for batch in batches:
            for row_slice in slice_by_size(
                batch["words"].value_lengths().to_numpy() + 1, _LOOKUP_WORDS
            ):
                words = batch["words"][row_slice]
                ranks = (
                    pc.index_in(words.flatten(), frequent_words)
                    .fill_null(-1)
                    .to_numpy()
                    + 1
                )
                yield batch[row_slice], words.offsets.to_numpy() - words.offsets[
                    0
                ].as_py(), ranks


def _reassemble_texts(
    batches: Iterator[pa.RecordBatch], kept: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch, doc_offsets in _rebatch_by_document(batches):
        first_rows = batch.select(kept).take(doc_offsets[:-1])
        pieces = batch["piece"].take(pc.index_in(first_rows["ids"].values, batch["id"]))
        texts = _concat_by_document(pieces, first_rows["ids"].offsets).to_pylist()
        decoded = [text.decode(errors="replace") for text in texts]
        yield first_rows.append_column("text", pa.array(decoded, pa.string()))
