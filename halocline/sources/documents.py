"""Read and write profile documents for web clients, as JSON Lines or in a document database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructField, StructType

from halocline.functions.stamps import MIN_STAMP
from halocline.sources.tables import PROFILE_SCHEMA, SCHEMAS
from halocline.workspace import join_path

# Maps each store column to the document key that web clients expect.
DOCUMENT_KEYS = {
    "record_id": "_id",
    "juld": "juld",
    "cycle_number": "cycleNumber",
    "float_serial_no": "floatSerialNo",
    "pres": "PRES",
    "temp": "TEMP",
    "psal": "PSAL",
    "longitude": "longitude",
    "latitude": "latitude",
    "config_mission_number": "configMissionNumber",
    "platform_type": "platformType",
    "project_name": "projectName",
    "platform_number": "platformNumber",
    "date_update": "dateUpdate",
}

# The collection where web clients expect the checkpoint document, {_id: 0, date: timestamp}.
PROGRESS_COLLECTION = "latestProgress"


def to_documents(records: DataFrame) -> DataFrame:
    """Rename store columns to their document keys."""
    return records.toDF(*(DOCUMENT_KEYS.get(name, name) for name in records.columns))


def write_documents(records: DataFrame, folder: str) -> None:
    """Write JSON Lines to a new folder, keeping null fields and encoding NaN as "NaN"."""
    to_documents(records).write.json(folder, ignoreNullFields=False)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents and restore the store's column names."""
    schema = StructType.fromDDL(SCHEMAS["stored_profiles"])
    return spark.read.json(folder, _document_schema(schema), mode="FAILFAST").toDF(
        *schema.names
    )


def _document_schema(store_schema: StructType) -> StructType:
    return StructType(
        [StructField(DOCUMENT_KEYS[f.name], f.dataType) for f in store_schema]
    )


@dataclass(frozen=True)
class DocumentDatabase:
    """A profile collection and a checkpoint collection, backed by any Spark data source.

    A document's `_id` combines its store ID and `record_id`, so writes are idempotent in a database
    that upserts on `_id`, and no store overwrites another's documents. Options may contain
    credentials and are excluded from the repr.
    """

    format: str
    profile_options: Mapping[str, str] = field(repr=False)
    progress_options: Mapping[str, str] = field(repr=False)

    @classmethod
    def mongodb(cls, uri: str, database: str, collection: str) -> DocumentDatabase:
        """Configure a MongoDB backend. Requires its Spark connector, version 10 or later."""
        connection_options = {"connection.uri": uri, "database": database}
        return cls(
            "mongodb",
            {**connection_options, "collection": collection},
            {**connection_options, "collection": PROGRESS_COLLECTION},
        )

    @classmethod
    def json_folders(cls, folder: str) -> DocumentDatabase:
        """Configure both collections as JSON Lines under `folder`, ready for bulk import."""
        return cls(
            "json",
            *(
                {"path": join_path(folder, n)}
                for n in ("profiles", PROGRESS_COLLECTION)
            ),
        )

    def append_profiles(self, records: DataFrame, store_id: str) -> None:
        """Append a store's records as documents."""
        keyed = records.withColumn(
            "record_id", concat_ws("-", lit(store_id), "record_id")
        )
        to_documents(keyed).write.save(
            format=self.format, mode="append", **self.profile_options
        )

    def read_profiles(self, spark: SparkSession) -> DataFrame:
        """Read documents as `document_id` followed by the store's standard profile columns."""
        schema = StructType.fromDDL(f"record_id string, {PROFILE_SCHEMA}")
        reader = spark.read.format(self.format).schema(_document_schema(schema))
        return reader.load(**self.profile_options).toDF(
            "document_id", *schema.names[1:]
        )

    def save_progress(self, spark: SparkSession, checkpoint: str) -> None:
        """Save the checkpoint document."""
        one_row = spark.range(1, numPartitions=1)
        document = one_row.select(lit(0).alias("_id"), lit(checkpoint).alias("date"))
        document.write.save(format=self.format, mode="append", **self.progress_options)

    def load_progress(self, spark: SparkSession) -> str:
        """Return the saved checkpoint, or `MIN_STAMP` if there is none."""
        reader = spark.read.format(self.format).schema("_id int, date string")
        try:
            checkpoints = reader.load(**self.progress_options)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return MIN_STAMP
        return checkpoints.agg(F.max("date")).first()[0] or MIN_STAMP
