"""Parquet tables partitioned by load date, such as silver and quarantine."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.dates import as_date
from cupel.operators.conform import align_to_schema, add_missing_columns
from cupel.sources import layout
from cupel.sources.files import Folder, escape_glob, parse_partition_value
from cupel.sources.tables import empty_table

# Default values for history columns that are missing from a table's schema.
HISTORY_DEFAULTS = {"segmento": "NA", "response": None}

_REWRITE_PREFIX = "_rewrite"
_RECOVERED_MARKER = "_RECOVERED"


@dataclass(frozen=True)
class DatedTable:
    """A table overwritten per date partition. `schema` includes the date column as a string."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "odate"
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if not self.path or not self.path.strip():
            raise ValueError("A table's path must not be empty")
        if self.date_column not in self.schema.names:
            raise ValueError(f"The schema lacks the date column {self.date_column}")

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. A nonexistent table is read as empty; other errors propagate."""
        if not self._folder.exists():
            return empty_table(self.spark, self.schema)
        return self._read(self.path)

    def read_before(self, load_date: str) -> DataFrame:
        """Read the partitions before `load_date`, so that a rerun never reads its own output."""
        return self.read().filter(col(self.date_column) < load_date)

    def read_dates(self, dates: Iterable[str]) -> DataFrame:
        """Read the partitions for `dates` without listing the files in other partitions."""
        partition_paths = self._date_folders()
        selected_paths = [
            partition_paths[day] for day in sorted(partition_paths.keys() & dates)
        ]
        if not selected_paths:
            return empty_table(self.spark, self.schema)
        return self._read(*selected_paths, basePath=self.path)

    def stored_dates(self) -> list[str]:
        """Return the load dates that have a partition directory, in ascending order."""
        return sorted(self._date_folders())

    def dates_in(self, df: DataFrame) -> list[str]:
        """Return the distinct load dates in `df`, in ascending order."""
        return sorted(
            row[0] for row in df.select(self.date_column).distinct().collect()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by date to avoid writing many small files."""
        return layout.clustered(df, self.date_column)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._writer(self.clustered(df)).mode("append").parquet(self.path)

    def replace(self, df: DataFrame, dates: Iterable[str] = ()) -> None:
        """Overwrite only the partitions whose date appears in `df` or `dates`.

        New files are committed only after all are written, so a failed write preserves the
        existing data. A partition in `dates` that receives no rows is left empty.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        dates_to_clear = set(self.stored_dates()).intersection(dates)
        if dates_to_clear:
            dates_to_clear -= set(self.dates_in(df))
        writer.mode("overwrite").parquet(self.path)
        if dates_to_clear:
            self.clear(dates_to_clear)

    def clear(self, dates: Iterable[str]) -> None:
        """Truncate the existing partitions for `dates`."""
        partition_paths = self._date_folders()
        empty_df = empty_table(self.spark, self.schema).drop(self.date_column)
        for day in partition_paths.keys() & dates:
            empty_df.write.parquet(
                partition_paths[day], mode="overwrite", compression=self.compression
            )

    def save(self, df: DataFrame, load_date: str) -> None:
        """Conform `df` to the schema, set its date to `load_date` and overwrite that partition."""
        as_date(load_date)
        self.replace(df.withColumn(self.date_column, lit(load_date)), [load_date])

    def rewrite(self, df: DataFrame, dates: Iterable[str]) -> None:
        """Overwrite partitions, as `replace` does, when `df` is derived from those same partitions.

        A partition directory is briefly missing during the commit, and `df` can't be recomputed
        without it. A hidden staging copy is kept until the commit completes, for `recover` to use.
        """
        with self._folder.temporary(_REWRITE_PREFIX) as staging_dir:
            staging_path = f"{staging_dir}/rows"
            align_to_schema(df, self.schema).write.parquet(staging_path)
            self.replace(self._read(staging_path), dates)

    def recover(self) -> None:
        """Restore the partitions left missing by an interrupted `rewrite`."""
        for marker in self._folder.glob(f"{_REWRITE_PREFIX}-*/rows/_SUCCESS"):
            staging_path = marker.removesuffix("/_SUCCESS")
            if Folder(self.spark, staging_path).exists(_RECOVERED_MARKER):
                continue
            staged_df = self._read(staging_path)
            self.replace(
                staged_df.filter(~col(self.date_column).isin(self.stored_dates()))
            )
            Folder(self.spark, staging_path).mark(_RECOVERED_MARKER)

    def _date_folders(self) -> dict[str, str]:
        paths = self._folder.glob(f"{self.date_column}=*")
        return {parse_partition_value(path): path for path in paths}

    def _read(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**options)
        # Spark reads an empty-string partition value back as null.
        return reader.parquet(*map(escape_glob, paths)).fillna("", self.date_column)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = align_to_schema(df, self.schema).write.option(
            "compression", self.compression
        )
        return writer.partitionBy(self.date_column)


def read_history(
    tables: Iterable[DatedTable],
    run_date: str,
    defaults: Mapping[str, str | None] = HISTORY_DEFAULTS,
) -> DataFrame:
    """Union all reviews published before `run_date` from tables with different schemas.

    Columns are matched by name. A default applies only when a table's schema lacks the column.
    """
    columns = ("id", *schemas.REVIEW_FIELDS, *defaults)
    history_dfs = (
        add_missing_columns(table.read_before(run_date), defaults) for table in tables
    )
    return reduce(DataFrame.unionByName, (df.select(*columns) for df in history_dfs))
