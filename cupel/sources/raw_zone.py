"""The bronze zone: raw Parquet files, stored as delivered under `<app>/odate=<date>/`."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cupel import schemas
from cupel.dates import as_date
from cupel.functions.expressions import Expr, literal, aliased_columns
from cupel.sources.files import Folder, escape_glob, parse_partition_value
from cupel.sources.layout import clustered
from cupel.sources.streams import read_file_stream
from cupel.sources.tables import empty_table

# Directory names cannot contain `/` or `:`, so app names encode them as `%2F` and `%3A`. A percent
# sign is encoded as `%25` only where it would otherwise be read as the start of such an escape.
_ESCAPE_SUFFIX_PATTERN = "((?:25)*(?:2F|3A))"


def _encode_app_folder(app: str) -> str:
    return (
        re.sub(f"%{_ESCAPE_SUFFIX_PATTERN}", r"%25\1", app)
        .replace("/", "%2F")
        .replace(":", "%3A")
    )


def _decode_app_folder(dir_name: Expr) -> Expr:
    """Invert `_encode_app_folder` for a directory name in the URL-encoded form Spark reports."""
    url_decoded = f"url_decode(replace({dir_name}, '+', '%2B'))"
    unescaped = f"replace(replace({url_decoded}, '%2F', '/'), '%3A', ':')"
    app = f"regexp_replace({unescaped}, '%25{_ESCAPE_SUFFIX_PATTERN}', '%$1')"
    return f"IF(contains({dir_name}, '%'), {app}, {dir_name})"


@dataclass(frozen=True)
class RawZone:
    """Reader and writer for raw files. App, segment and load date are derived from the path.

    Files may be nested at any depth under their date partition, such as in `hour=03/` or `retry/`.
    """

    spark: SparkSession
    path: str

    def read(
        self, dates: Sequence[str], segments: Sequence[str] = schemas.SEGMENTS
    ) -> DataFrame:
        """Read the given load dates for every app in `segments`, adding a `segmento` column.

        Only the requested date partitions are listed. Missing or empty partitions add no rows;
        any other problem, such as a corrupt file, raises an error.
        """
        for load_date in dates:
            as_date(load_date)
        segment_dfs = [
            self._read_folders(
                f"*_{escape_glob(segment)}/odate={{{','.join(dates)}}}"
            ).select("*", *aliased_columns(segmento=literal(segment)))
            for segment in segments
        ]
        return reduce(DataFrame.unionByName, segment_dfs)

    def read_everything(self) -> DataFrame:
        """Read all dates and apps, including apps that belong to no segment."""
        return self._read_folders("*/odate=*")

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream existing and newly arriving files for all dates and apps."""
        pattern = f"{escape_glob(self.path)}/*/odate=*"
        raw_df = read_file_stream(
            self.spark, pattern, schemas.RAW_FILE, files_per_batch
        )
        return self._with_lineage(raw_df)

    def _read_folders(self, pattern: str) -> DataFrame:
        partition_paths = Folder(self.spark, self.path).glob(pattern)
        if not partition_paths:
            return empty_table(self.spark, schemas.BRONZE)
        reader = self.spark.read.schema(schemas.RAW_FILE).option(
            "recursiveFileLookup", True
        )
        return self._with_lineage(reader.parquet(*map(escape_glob, partition_paths)))

    def _with_lineage(self, raw_df: DataFrame) -> DataFrame:
        """Add lineage columns, taking app and date from the first date partition under the root."""
        odate_occurrence = self.path.count("/odate=") + 1
        path_prefix = (
            f"substring_index(_metadata.file_path, '/odate=', {odate_occurrence})"
        )
        path_suffix = f"substring(_metadata.file_path, length({path_prefix}) + length('/odate=') + 1)"
        modified_at = "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)"
        lineage_columns = aliased_columns(
            app=_decode_app_folder(f"substring_index({path_prefix}, '/', -1)"),
            odate=f"substring_index({path_suffix}, '/', 1)",
            landed_at=f"convert_timezone('UTC', {modified_at})",
        )
        return raw_df.select(*schemas.RAW_FILE.names, *lineage_columns)

    def land(self, df: DataFrame) -> None:
        """Append rows as new files partitioned by `app` and `odate`, keeping existing files.

        Spark can only write `app=<name>` directories, so the rows are staged in one job and whole
        directories are then moved into place. An existing date partition gets a new subdirectory.
        """
        zone_dir = Folder(self.spark, self.path)
        with zone_dir.temporary("_landing") as staging_path:
            raw_df = df.select(*schemas.RAW_FILE.names, "app", "odate")
            clustered(raw_df, "app", "odate").write.partitionBy("app", "odate").parquet(
                staging_path
            )
            for partition_path in Folder(self.spark, staging_path).glob("app=*"):
                app_dir = (
                    _encode_app_folder(parse_partition_value(partition_path))
                    or partition_path.rpartition("=")[2]
                )
                self._move_app(zone_dir, partition_path, app_dir)

    def _move_app(self, zone_dir: Folder, source_path: str, app_dir: str) -> None:
        if not zone_dir.exists(app_dir):
            zone_dir.move_in(source_path, app_dir)
            return
        for date_dir in Folder(self.spark, source_path).names():
            subdir = (
                f"/landed-{uuid.uuid4().hex}"
                if zone_dir.exists(f"{app_dir}/{date_dir}")
                else ""
            )
            zone_dir.move_in(
                f"{source_path}/{date_dir}", f"{app_dir}/{date_dir}{subdir}"
            )
