"""Read Parquet files written with different versions of a table's schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitals.operators.columns import Columns, conform_schema
from vitals.sources.schemas import to_ddl


def read_with_schema_evolution(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Columns,
    renames: Mapping[str, str],
) -> DataFrame:
    """Read all schema versions in one scan, by column name. Missing columns are null and undeclared ones are ignored.

    An explicit schema of the declared columns and their old names avoids reading every footer, as `mergeSchema` would.

    Args:
        renames: Maps a column's old name to its declared name.
    """
    read_columns = {
        **columns,
        **{old_name: columns[new_name] for old_name, new_name in renames.items()},
    }
    return conform_schema(
        spark.read.schema(to_ddl(read_columns)).parquet(*paths), columns, renames
    )
