"""Jobs that run the corpus operators on a directory of Parquet tables with production parameters.

Each job takes ``(spark, data_dir)`` and returns an audit report with digests in place of large outputs.
Call the underlying operator directly to get the texts, tokens or spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.llm import (
    bpe,
    jaccard,
    language,
    packing,
    repeats,
    sharding,
    token_counts,
    warc,
)
from ampyard.llm.embedding_dedup import SearchConfig, cluster_embeddings
from ampyard.llm.neighbours import nearest_neighbours
from ampyard.llm.support.expressions import to_utf8_bytes
from ampyard.llm.support.workspace import workspace
from ampyard.sources.storage import (
    materialize,
    resolve_output_folder,
    new_scratch_folder,
)

TOKEN_LIMIT = 512
N_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
SEQUENCE_LENGTH = 4_096
END_OF_DOCUMENT = 2
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it has too few splits to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, df[0]).sortWithinPartitions(df[0])
    return df


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report digests of both results."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )

    def build_report(ids: Column, tables: Column) -> Column:
        return F.struct(
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(bpe.little_endian(ids, tables), 256).alias("ids_sha256"),
            F.sha2(bpe.decode(ids, tables), 256).alias("decoded_sha256"),
        )

    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.map_ids(encoded_df, vocabulary, build_report).select(
        "doc_id", "token_ids.*"
    )


def token_budget(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and how many characters fit within the 512-token limit."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = token_counts.with_prefix_counts(
        docs, _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    )
    prefix_counts = F.col("prefix_tokens")
    return counts_df.select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        token_counts.total_tokens(prefix_counts).alias("n_tokens"),
        (token_counts.total_tokens(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix(prefix_counts, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC files in ``output``, then read them back and return an inventory."""
    output_dir = resolve_output_folder(spark, output, "archive_pages")
    with workspace(spark):
        archives = warc.write_archives(
            read_table(spark, data_dir, "pages"), new_scratch_folder(spark)
        )
        if (
            error_row := warc.normalise(archives, output_dir)
            .filter(F.col("error").isNotNull())
            .first()
        ):
            raise OSError(
                f"{error_row.source} could not be read back: {error_row.error}"
            )
    return warc.page_inventory(warc.read_records(warc.read_index(spark, output_dir)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, and report removal counts and a digest of the remaining bytes."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        (_byte_length("text") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping duplicate texts adjacent."""
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_byte_length("text") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.xxhash64(to_utf8_bytes("text")).alias("text_hash"),
    )
    size_col, group_col, id_col = map(F.col, ("size", "text_hash", "doc_id"))
    sharded_df = sharding.assign_shards(
        materialize(manifest_df), N_SHARDS, size_col, group_col, id_col
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and report the position of each document segment."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), n=5, threshold=0.8
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    prediction = language.identify(train_language_prototypes(docs))
    predictions_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return cluster_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"),
        SearchConfig(threshold=0.93),
    )


def train_language_prototypes(docs: DataFrame) -> language.Prototypes:
    """Train language prototypes on the labelled documents, holding out a third for evaluation."""
    return language.train(docs.filter(~_is_held_out()))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``packing.pack`` with the production tokenizer and add a checksum of each segment's token ids."""
    tokenizer_file = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    return packing.pack(docs, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _byte_length(column: str) -> Column:
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
