"""Flatten landed JSON payloads without a fixed schema, so that fields added by a vendor are stored and reported."""

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import MapType, StructType

from vitals.functions.sql import literal
from vitals.jobs.validation import MALFORMED_DOCUMENTS
from vitals.operators.columns import (
    derive_columns,
    derive_column_once,
    project,
    summarise,
)
from vitals.operators.rows import dedup_latest
from vitals.operators.variants import flatten_variants
from vitals.session import Scratch, even_scans, run_concurrently
from vitals.sources.landing import LANDED_NAMES
from vitals.sources.schemas import FEED_COLUMNS, LOADER_COLUMNS, to_ddl, columns_of_type
from vitals.sources.store import CommitLog, Store, Table

logger = logging.getLogger(__name__)

VALUE_COLUMNS = {
    **LOADER_COLUMNS,
    **columns_of_type("STRING", "field kind"),
    "number_value": "DOUBLE",
    "text_value": "STRING",
    "content": "VARIANT",
}

# SQL expression that extracts each kind of value as a typed column.
_VALUE_EXPR_BY_KIND = {
    "number": "number_value",
    "string": "text_value",
    "boolean": "text_value = 'true'",
    "list": "content",
}

_MAX_LOGGED_FIELDS = 100
_BROADCAST_SEQS = 1_000_000

# Input bytes per task, sized so that the flattened values roughly fit in one task's in-memory sort.
_TASK_BYTES = 4 << 20


def payload_values_table(feed: str) -> Table:
    """Return the table definition for a feed's flattened payloads, as produced by `flatten_variants`."""
    return Table(
        f"payload_values_{feed}",
        VALUE_COLUMNS,
        key=("field", "seq"),
        partition=None,
        compression="zstd",
    )


def payload_fields_table(feed: str) -> Table:
    """Return the table definition for a feed's fields by kind, flagged by whether the declared schema includes them."""
    columns = {
        **columns_of_type("STRING", "feed field kind"),
        "documents": "BIGINT",
        "declared": "BOOLEAN",
    }
    return Table(
        f"payload_fields_{feed}",
        {**columns, "first_landed": "TIMESTAMP_NTZ"},
        ("field", "kind"),
        None,
    )


def payload_rejects_table(feed: str) -> Table:
    return replace(MALFORMED_DOCUMENTS, name=f"payload_rejects_{feed}")


def _declared_field_predicates(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _declared_field_predicates(field.dataType, f"{path}.")
        elif isinstance(field.dataType, MapType):
            yield f"startswith(field, {literal(f'{path}.')})"
        else:
            yield f"field = {literal(path)}"


def _is_declared(feed: str) -> str:
    if feed not in FEED_COLUMNS:
        return "false"
    landed_columns = {
        LANDED_NAMES.get(feed, {}).get(name, name): sql_type
        for name, sql_type in FEED_COLUMNS[feed].items()
    }
    return " OR ".join(
        _declared_field_predicates(StructType.fromDDL(to_ddl(landed_columns)))
    )


def _read_documents(store: Store, folder: str) -> DataFrame:
    """Parse JSON lines into `value` and the loader columns. Lines that are not objects with a `seq` keep their `raw` text."""
    lines = store.spark.read.text(folder, recursiveFileLookup=True).filter(
        "trim(value) != ''"
    )
    parsed = derive_column_once(
        project(lines, raw="value", file="_metadata.file_path"),
        "value",
        "try_parse_json(raw)",
    )
    loader_exprs = {
        name: f"try_variant_get(value, '$.{name}', '{sql_type}')"
        for name, sql_type in LOADER_COLUMNS.items()
    }
    return derive_columns(
        derive_columns(parsed, **loader_exprs), raw="IF(seq IS NULL, raw, NULL)"
    )


def _deduplicate_documents(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate by `seq`. If the duplicate keys can be broadcast, only their rows are shuffled and materialised again."""
    duplicate_seqs = scratch.keep(
        summarise(documents, ["seq"], copies="count(*)")
        .filter("copies > 1")
        .select("seq")
    )
    if duplicate_seqs.count() > _BROADCAST_SEQS:
        return scratch.keep(dedup_latest(documents, ["seq"]), dense=True)
    unique_df, duplicates_df = (
        documents.join(broadcast(duplicate_seqs), "seq", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(
        scratch.keep(dedup_latest(duplicates_df, ["seq"]), dense=True)
    )


def _log_undeclared_fields(store: Store, feed: str) -> None:
    values = store.read(payload_values_table(feed))
    field_stats = summarise(
        values, ["field", "kind"], documents="count(*)", first_landed="min(landed_at)"
    )
    fields = derive_columns(
        field_stats, feed=literal(feed), declared=_is_declared(feed)
    )
    store.write(
        payload_fields_table(feed),
        fields,
        observe={"fields": "count(*)", "undeclared": "count_if(NOT declared)"},
    )
    logger.info(
        "%s has %d fields, %d of them undeclared.",
        feed,
        *store.metrics(payload_fields_table(feed)).values(),
    )
    for row in (
        store.read(payload_fields_table(feed))
        .filter("NOT declared")
        .orderBy("field", "kind")
        .take(_MAX_LOGGED_FIELDS)
    ):
        logger.warning(
            "%s has the undeclared %s %s in %d documents.",
            feed,
            row.kind,
            row.field,
            row.documents,
        )


def flatten_feed(store: Store, feed: str, folder: str) -> None:
    """Flatten all JSON lines under a folder and overwrite the feed's payload values and fields tables.

    Only `seq`, `user_id` and `landed_at` are known in advance. Documents are deduplicated by `seq`.
    Lines that are not objects with a `seq` are quarantined in the rejects table.
    """
    with even_scans(store.spark, _TASK_BYTES), Scratch(
        store.spark, "payloads"
    ) as scratch:
        documents = scratch.keep(_read_documents(store, folder), dense=True)
        store.write(
            payload_rejects_table(feed),
            derive_columns(documents.filter("seq IS NULL"), feed=literal(feed)),
        )
        valid_df = project(
            documents.filter("seq IS NOT NULL"), *LOADER_COLUMNS, "value"
        )
        flat_df = flatten_variants(
            _deduplicate_documents(valid_df, scratch), list(LOADER_COLUMNS), scratch
        )
        store.write(
            payload_values_table(feed),
            flat_df.filter(f"field NOT IN ({', '.join(map(literal, LOADER_COLUMNS))})"),
        )
    _log_undeclared_fields(store, feed)


def flatten_feeds(store: Store, root: str) -> list[str]:
    """Flatten each subfolder of `root` as a feed of the same name, and return the feed names."""
    feeds = CommitLog(store.spark, root).subfolders()
    with even_scans(store.spark, _TASK_BYTES):
        run_concurrently(
            store.spark,
            *(partial(flatten_feed, store, feed, f"{root}/{feed}") for feed in feeds),
        )
    return feeds


def read_wide(store: Store, feed: str, most_columns: int = 1_000) -> DataFrame:
    """Pivot a feed's flattened payloads to one row per document and one typed column per field.

    Documents without values are omitted. A field with several kinds gets one `field:kind` column per kind.

    Raises:
        ValueError: If this needs more than `most_columns` columns, e.g. when a vendor uses ids as field names.
    """
    fields = (
        store.read(payload_fields_table(feed))
        .select("field", "kind")
        .orderBy("field", "kind")
        .take(most_columns + 1)
    )
    if len(fields) > most_columns:
        raise ValueError(
            f"{feed} has over {most_columns} fields; read {payload_values_table(feed).name} instead."
        )
    kind_counts = Counter(field for field, _ in fields)
    aggregates = {name: f"first({name})" for name in ("user_id", "landed_at")}
    for field, kind in fields:
        value_expr = f"first({_VALUE_EXPR_BY_KIND[kind]}) FILTER (WHERE field = {literal(field)} AND kind = '{kind}')"
        aggregates[field if kind_counts[field] == 1 else f"{field}:{kind}"] = value_expr
    return summarise(store.read(payload_values_table(feed)), ["seq"], **aggregates)
