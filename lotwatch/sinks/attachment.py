"""CSV attachments that round-trip without data loss."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwatch.sinks.versions import StoredFolder

# CSV files with quoted line breaks are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them and treat backslashes as literals, as spreadsheets expect.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class CsvField(NamedTuple):
    """A report column's name, CSV header and output data type."""

    name: str
    heading: str
    type: str


# Recipients' existing spreadsheets depend on these header names.
PRICE_FIELDS = [
    CsvField("iata", "Iata", "string"),
    CsvField("airport", "Airport", "string"),
    CsvField("lot_id", "ListingID", "bigint"),
    CsvField("listing", "Listing", "string"),
    CsvField("start_ts", "From", "timestamp_ntz"),
    CsvField("end_ts", "To", "timestamp_ntz"),
    CsvField("base_price", "Base Price", "decimal(12,2)"),
    CsvField("new_price", "Price", "decimal(12,2)"),
    CsvField("updated_at", "Updated At", "timestamp_ntz"),
]
SOLDOUT_FIELDS = [
    CsvField("iata", "IATA", "string"),
    CsvField("airport", "Airport", "string"),
    CsvField("location_id", "ParentId", "bigint"),
    CsvField("lot_id", "ChildId", "bigint"),
    CsvField("listing", "Listing", "string"),
    CsvField("capacity", "Capacity", "int"),
    CsvField("booked", "Booked", "int"),
    CsvField("available", "Available", "int"),
    CsvField("soldout_date", "soldOutDate", "date"),
    CsvField("utilization", "Utilization", "decimal(18,4)"),
]


class CsvAttachment(StoredFolder):
    """A folder of CSV files that preserves row order when read in file name order.

    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[CsvField]
    ) -> None:
        super().__init__(spark, path)
        self._fields = fields

    def write(self, df: DataFrame) -> None:
        """Replace any previous export with ``df``. The header is written even with no rows."""
        export_df = df.select(
            [col(f.name).cast(f.type).alias(f.heading) for f in self._fields]
        )
        with self.replacing() as folder:
            export_df.write.options(
                **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
            ).csv(folder)

    def read(self, folder: str | None = None) -> DataFrame:
        """Read ``folder``, by default the published export. Invalid headers or values fail."""
        schema = ", ".join(f"`{field.heading}` {field.type}" for field in self._fields)
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            # Empty fields are null with any nullValue; the default would also read "" as null.
            nullValue=uuid.uuid4().hex,
        )
        return reader.csv(folder or self.current).toDF(
            *(field.name for field in self._fields)
        )
