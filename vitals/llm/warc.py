"""Read and write web pages as `.warc.zst` archives compressed with a shared, trained Zstandard dictionary."""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    pmod,
    rand,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitals.llm.arrays import text_slices
from vitals.llm.files import resolve_folder_uri, open_file, published_file
from vitals.llm.frames import SLICE_BYTES, document_key
from vitals.llm.joins import skew_inner_join
from vitals.llm.warc_records import (
    dictionary_frame,
    format_record,
    read_records,
    record_compressor,
    train_dictionary,
)
from vitals.session import Scratch

INDEX_COLUMNS = "page_id long, file string, offset long, length long"
RECORD_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
_SUFFIX = ".warc.zst"


def write_warc(
    pages_df: DataFrame,
    folder: str,
    fetched_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 100,
    sample_records: int = 1_000,
    sample_bytes: int = 32 << 20,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder, and return an index of record locations (`INDEX_COLUMNS`).

    The dictionary is trained on a random sample of full records, which stops at `sample_records` or on reaching
    `sample_bytes`. It is stored in a skippable frame at the start of every archive. Each record is a separate frame,
    allowing random access. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    smallest id is written as a response and the others as revisit records that refer to it.

    Null payloads are written as empty, and null ids sort last. A null or empty URL reads back as null; spaces and
    control characters in URLs are percent-encoded. Rows with the same id and payload produce identical records.
    """
    spark = pages_df.sparkSession
    folder_uri = resolve_folder_uri(spark, folder, fresh=True)
    warc_date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    normalised_df = pages_df.select(
        col(id_column).cast("long").alias("page_id"),
        make_valid_utf8(url_column).alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    )
    dictionary = train_dictionary(
        _sample_records(normalised_df, sample_records, sample_bytes, warc_date),
        dictionary_bytes,
    )
    leading_frame = dictionary_frame(dictionary)
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_COLUMNS))

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice].to_pylist()
            for batch in batches
            for row_slice in text_slices(batch["payload"], SLICE_BYTES)
        )
        if not (chunk := next(chunks, None)):
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
        compressor = record_compressor(dictionary, level)
        with published_file(folder_uri, file_name) as archive:
            offset = archive.write(leading_frame)
            while chunk:
                index_entries = []
                for page in chunk:
                    length = archive.write(
                        compressor.compress(format_record(**page, date=warc_date))
                    )
                    index_entries.append(
                        {
                            "page_id": page["page_id"],
                            "file": file_name,
                            "offset": offset,
                            "length": length,
                        }
                    )
                    offset += length
                yield pa.RecordBatch.from_pylist(index_entries, index_schema)
                chunk = next(chunks, None)

    index_path = f"{folder.rstrip('/')}/_index/records"
    keyed_df = normalised_df.withColumn("key", document_key("page_id", "payload"))
    with Scratch(spark, "warc") as scratch:
        records_df = keyed_df.join(
            _find_revisits(keyed_df, min_revisit_bytes, scratch), "key", "left"
        ).drop("key")
        records_df.mapInArrow(write_archive, INDEX_COLUMNS).write.parquet(index_path)
    return spark.read.schema(INDEX_COLUMNS).parquet(index_path)


def _sample_records(
    pages_df: DataFrame, max_records: int, max_bytes: int, warc_date: str
) -> list[bytes]:
    """Sample records for dictionary training, oversampling by 2x so that the sample is rarely too small."""
    sampled_df = pages_df.sample(
        min(1.0, (2 * max_records + 50) / max(pages_df.count(), 1)), seed=0
    ).withColumn("lot", rand(0))
    preceding_bytes = F.sum(F.length("payload")).over(Window.orderBy("lot")) - F.length(
        "payload"
    )
    capped_df = (
        sampled_df.orderBy("lot")
        .limit(max_records)
        .withColumn("held", preceding_bytes)
        .where(col("held") < max_bytes)
    )
    return [
        format_record(**page, date=warc_date)
        for page in capped_df.select(pages_df.columns).toArrow().to_pylist()
    ]


def _find_revisits(pages_df: DataFrame, min_bytes: int, scratch: Scratch) -> DataFrame:
    """Return the `key` of each page with a duplicate payload, along with the `original` page it duplicates.

    Only digests are shuffled by content, and the skew join spreads frequent ones across tasks. Payloads are shuffled
    by page key.
    """
    page = struct("key", "page_id", "url").alias("page")
    eligible_df = pages_df.where(F.length("payload") >= min_bytes)
    digests_df = scratch.keep(
        eligible_df.select(unhex(sha2("payload", 256)).alias("digest"), page)
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("copies")
    )
    matched_df = skew_inner_join(
        digests_df,
        scratch.keep(groups_df.where("copies > 1")),
        "digest",
        uses="copies",
        spread="page",
    )
    duplicates_df = matched_df.where("page.key != original.key")
    return scratch.keep(
        duplicates_df.select(
            "page.key", col("original").dropFields("key").alias("original")
        ).distinct()
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's archives into one row per response or revisit record (`RECORD_COLUMNS`).

    Each archive is streamed by a single task. Size and digest describe the full payload. A revisit has a null
    `payload` and holds the page id of its response in `refers_to`. A corrupt record fails the read.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            with open_file(uri) as archive:
                for record in read_records(archive):
                    records.append(record)
                    buffered_bytes += len(record["payload"] or b"") + 256
                    if buffered_bytes > 4 * SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    file_uri = concat(
        lit(f"{resolve_folder_uri(spark, folder)}/"), "_metadata.file_name"
    )
    return archives_df.select(file_uri.alias("file_path")).mapInArrow(
        read_archives, RECORD_COLUMNS
    )


def restore_payloads(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the matching response in the output of `read_warc`."""
    responses_df = records_df.where("record_type = 'response'")
    payloads_df = responses_df.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop("payload")
    # Salt the join to avoid skew: a payload shared by many pages is replicated across several tasks.
    salted_df = revisits_df.withColumn("salt", pmod(xxhash64("page_id"), lit(1_024)))
    replicated_df = (
        salted_df.select("payload_digest", "salt")
        .distinct()
        .join(payloads_df, "payload_digest")
    )
    return responses_df.unionByName(
        salted_df.join(replicated_df, ["payload_digest", "salt"], "left").drop("salt")
    )
