"""From raw documents to packed training sequences: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampyard.llm import jaccard, jobs, language, repeats
from ampyard.llm.support.workspace import use_small_batches, workspace
from ampyard.session import session_builder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    The filter depends only on the text, so duplicate rows get the same result and other columns may be null.
    """
    use_small_batches(spark)
    return language.keep_known_languages(docs, jobs.train_language_prototypes(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster of exact and near duplicates, with one row per ID.

    Rows with a null ID or no words are never treated as duplicates and are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated 200-byte substring, and drop documents that become empty.

    Removal respects character boundaries, and ``n_chars`` is updated to match. Other rows, including those
    with null or empty text, are unchanged.
    """
    nested_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = repeats.remove_repeats(nested_docs, whole_characters=True)
    is_unchanged = F.size("removed") == 0
    text = F.col("kept").cast("string")
    row = F.col("row")
    updated_row = row.withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    retained_docs = deduplicated.filter(is_unchanged | (F.length("kept") > 0))
    return retained_docs.select(
        F.when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and return the segments of 4,096-token sequences.

    Segments contain their token IDs; ``ampyard.llm.packing.assemble`` combines them into one row per sequence.
    """
    return jobs.pack_for_training(docs)


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    with workspace(spark) as materialize_result:
        docs = jobs.read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            with workspace(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize_result(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    with workspace(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
