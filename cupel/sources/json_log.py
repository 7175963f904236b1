"""Append-only JSON Lines logs, ready for ingestion into a search index."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.functions.documents import parse_json_strict, serialize_json
from cupel.functions.expressions import aliased_columns, struct
from cupel.schemas import extend_schema
from cupel.sources.files import Folder, escape_glob
from cupel.sources.tables import empty_table


@dataclass(frozen=True)
class JsonLog:
    """A directory of JSON Lines files whose documents conform to `schema`."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame) -> None:
        """Append one document per row. Nulls are written, so every document has every key."""
        self._lines(df).write.mode("append").text(self.path)

    def append_once(self, df: DataFrame, name: str) -> None:
        """Idempotently append a small batch as one file, skipping it if `name` was written."""
        log_dir = Folder(self.spark, self.path)
        file_name = f"part-{name}.txt"
        if not log_dir.exists(file_name):
            with log_dir.temporary("_pending") as staging_path:
                self._lines(df).coalesce(1).write.text(staging_path)
                [part_file] = Folder(self.spark, staging_path).glob("part-*")
                log_dir.move_in(part_file, file_name)

    def _lines(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(serialize_json(struct(*self.schema.names)))

    def read(self) -> DataFrame:
        """Read each line's parsed fields, with its raw text as `document`. Malformed lines fail."""
        if not Folder(self.spark, self.path).exists():
            return empty_table(self.spark, extend_schema(self.schema, "document"))
        lines_df = self.spark.read.text(escape_glob(self.path))
        parsed_df = lines_df.select(
            *aliased_columns(
                fields=parse_json_strict("value", self.schema), document="value"
            )
        )
        return parsed_df.select("fields.*", "document")
