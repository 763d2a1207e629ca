"""JSON Lines export of bars, partitioned by load date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import DateType, StringType

from eodlake.operators.records import to_records
from eodlake.schemas import RECORD_SCHEMA, build_schema
from eodlake.sources import files
from eodlake.sources.folders import no_rows, partition_writer

_LINE_SCHEMA = build_schema(record=StringType(), load_date=DateType())


@dataclass(frozen=True)
class JsonExport:
    """Reader and writer for the JSON Lines export under ``root``."""

    spark: SparkSession
    root: str

    def write(self, bars: DataFrame) -> None:
        """Overwrite the export for each load date in ``bars``. Null fields are included in every record."""
        records = to_records(bars).select(*RECORD_SCHEMA.names, "load_date")
        partition_writer(records, "load_date").option("ignoreNullFields", "false").json(
            self.root
        )

    def read(self) -> DataFrame:
        """Read the export, returning each line's load date, parsed fields and raw JSON ``record``."""
        if files.list_partition_values(self.spark, self.root, "load_date"):
            lines = self.spark.read.schema(_LINE_SCHEMA).text(self.root)
        else:
            lines = no_rows(self.spark, _LINE_SCHEMA)
        return lines.withColumn("parsed", from_json("record", RECORD_SCHEMA)).select(
            "load_date", "parsed.*", "record"
        )
