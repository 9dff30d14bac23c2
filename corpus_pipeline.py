"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes the previous stage's output, with the columns `doc_id`, `text`, `source` and `n_chars` plus any
extra columns. All columns are nullable, duplicate rows are allowed, and empty input produces empty output.

Stages return lazy DataFrames. These read intermediate tables, which are stored in `keep_in` if given and otherwise
never cleaned up, and they rely on the small Arrow batch size that the stage sets on the session. `run` cleans up the
tables and restores the setting.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, size

from vitals.llm import fuzzy_lines, mixing, quality, sentence_pieces, simhash
from vitals.llm.frames import (
    small_batch_scope,
    temp_column_name,
    use_small_batches,
    word_count,
)
from vitals.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_table, tokenizer_file
from vitals.session import Scratch, materialize, create_session_builder


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_in: Scratch | None = None
) -> DataFrame:
    """Drop documents rejected by the quality rules' label model, including null, empty and very short texts."""
    use_small_batches(spark)
    counts_col = temp_column_name()
    counted_df = materialize(
        docs.withColumn(counts_col, quality.text_counts("text")),
        "counted-documents",
        keep_in,
    )
    model = quality.fit_label_model(counted_df, counts_column=counts_col)
    return quality.drop_low_quality(counted_df, model, counts_column=counts_col).drop(
        counts_col
    )


def dedup_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_in: Scratch | None = None
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and recompute `n_chars`.

    A document is dropped if only a fragment remains: under half of its words, or fewer than `quality.MIN_WORDS`.
    Otherwise the edited lines of a near-duplicate document would survive and no longer match any other document.
    Documents with no removed lines are always kept.
    """
    use_small_batches(spark)
    spans_col = temp_column_name()
    original_words_col = temp_column_name()
    counted_df = docs.withColumn(original_words_col, word_count("text"))
    deduped_df = fuzzy_lines.remove_similar_lines(
        counted_df, spans_column=spans_col, keep_in=keep_in
    )
    is_fragment = (size(spans_col) > 0) & (
        word_count("text")
        < greatest(col(original_words_col) / 2, lit(quality.MIN_WORDS))
    )
    return (
        deduped_df.filter(~is_fragment)
        .withColumn("n_chars", length("text").cast("long"))
        .drop(spans_col, original_words_col)
    )


def dedup_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_in: Scratch | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group; texts without words form one group.

    This catches duplicates that line deduplication misses because their line wrapping or capitalisation differs.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(
        docs, shingle_words=4, max_distance=4, keep_in=keep_in
    )


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_in: Scratch | None = None
) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times, with its original id."""
    return mixing.mix_sources(
        docs, mixing.plan_mix(docs, word_count("text"), SOURCE_WEIGHTS, keep_in=keep_in)
    )


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_in: Scratch | None = None
) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids; null text produces no tokens."""
    use_small_batches(spark)
    model = sentence_pieces.PieceModel(tokenizer_file(PIECE_MODEL))
    return sentence_pieces.encode_pieces(docs, model).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized to shared storage; only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with small_batch_scope(spark), Scratch(spark, "corpus") as pipeline_scratch:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            with Scratch(spark, name) as stage_scratch:
                docs = materialize(
                    stage(spark, docs, sf_dir, stage_scratch),
                    name,
                    pipeline_scratch if stage_number < len(STAGES) else None,
                )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenised mix, as Parquet")
    args = parser.parse_args()
    run(
        create_session_builder("corpus-pipeline").getOrCreate(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
