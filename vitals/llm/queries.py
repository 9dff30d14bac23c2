"""Queries that run the text operators with production settings on a directory of Parquet tables."""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2

from vitals.llm import (
    collocations,
    fuzzy_lines,
    infilling,
    jaccard,
    mixing,
    passages,
    quality,
    sentence_pieces,
    simhash,
    token_files,
    toxicity,
    warc,
)
from vitals.llm.frames import word_count
from vitals.session import materialize, make_scratch_path

SOURCE_WEIGHTS = mixing.cycling_weights((1, 2, 3))
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PASSAGE_WORDS = 50
JACCARD_RULE = {"shingle_words": 4, "threshold": Fraction(85, 100)}
END_ID = 2
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in the environment variable TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _removed_char_count() -> Column:
    return aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of any length, keeping the first occurrence, and report the removed spans."""
    deduped_df = passages.remove_repeated_passages(
        _read_texts(spark, data_dir), min_chars=1
    )
    return deduped_df.withColumn("removed_chars", _removed_char_count())


def long_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, including within lines. Shorter duplicates are kept."""
    docs_df = _read_texts(spark, data_dir)
    deduped_df = passages.remove_repeated_passages(
        docs_df, min_chars=1, min_words=PASSAGE_WORDS, window_words=PASSAGE_WORDS
    )
    return deduped_df.withColumn("removed_chars", _removed_char_count())


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report the removed spans."""
    return fuzzy_lines.remove_similar_lines(_read_texts(spark, data_dir)).withColumn(
        "removed_chars", _removed_char_count()
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, its quality probability and whether it passes the quality filter."""
    counts_df = _read_texts(spark, data_dir).select(
        "doc_id", quality.text_counts("text").alias("counts")
    )
    counts_df = materialize(counts_df, "text-counts")
    model = quality.fit_label_model(counts_df, counts_column="counts")
    return quality.assess_quality(counts_df, model, counts_column="counts").drop(
        "counts"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, upsampling each source at most 3x."""
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count("text").alias("size")),
        "document-sizes",
    )
    mix_df = mixing.assign_copies(
        sizes_df, mixing.plan_mix(sizes_df, col("size"), SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    model = sentence_pieces.PieceModel(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return sentence_pieces.encode_pieces(_read_texts(spark, data_dir), model).drop(
        "text"
    )


def packed_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's offset, length and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _read_texts(spark, data_dir), output_dir, tokenizer_path, END_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each record's metadata."""
    output_dir = make_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records_df = warc.read_warc(spark, output_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four folds. The fifth fold is marked `held_out`."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    docs_df = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and the smallest id in its cluster at 85% Jaccard similarity."""
    return jaccard.cluster_similar_documents(
        _read_texts(spark, data_dir), **JACCARD_RULE
    )


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `jaccard_groups` with each document's number of direct neighbours in the similarity graph."""
    return jaccard.cluster_similar_documents(
        _read_texts(spark, data_dir), **JACCARD_RULE, count_links=True
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, ranked by association strength."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle splits and format, with checksums of the output and restored text."""
    examples_df = infilling.fill_in_middle(_read_texts(spark, data_dir))
    checksums = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(infilling.restore_original_text(), 256),
    }
    return examples_df.withColumns(checksums).drop("text")
