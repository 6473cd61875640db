"""How a topic's records become landed rows, for logs in JSON and in Avro."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import utc_midnight
from rivulet.functions.json_records import key_id
from rivulet.model import RECORD_ID, TableSpec
from rivulet.operators import avro, records
from rivulet.sinks.landed import RECORD_KEY, ROWS

REJECTED = "rejected"


@dataclass(frozen=True)
class Decoding:
    """``decode`` turns the records of a topic into one row each; ``split`` says which of them go to which table.

    Decoded rows have the record's topic, partition and offset, and for tables
    with personal data the key that the record was sent under.
    """

    decode: Callable[[DataFrame, TableSpec], DataFrame]
    split: Callable[[TableSpec], dict[str, Callable[[DataFrame], DataFrame]]] | None = None

    def rows(self, frames: DataFrame, spec: TableSpec) -> DataFrame:
        """What lands of a topic, with the identities of the records."""
        decoded = self.decode(frames, spec)
        return self.split(spec)[ROWS](decoded) if self.split else decoded


def _decode_json(frames: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.personal:
        return records.landed_rows(frames.withColumn(RECORD_KEY, key_id(F.col("key"))), spec, keep=(RECORD_KEY,))
    return records.landed_rows(frames, spec)


#: Every record gives a row; a tombstone or a value that does not decode has no data in it.
JSON = Decoding(_decode_json)


def avro_records(registry: avro.Registry) -> Decoding:
    """Framed Avro records: decoded ones land, tombstones do not, and failures are kept with their reason."""

    def decode(frames: DataFrame, spec: TableSpec) -> DataFrame:
        topic = frames.where(F.col("topic") == spec.topic)
        key = [avro.decode_keys(registry, spec).alias(RECORD_KEY)] if spec.personal else []
        return topic.select(*RECORD_ID, *key, "value", avro.decode_values(topic, registry, spec).alias("d"))

    def split(spec: TableSpec) -> dict[str, Callable[[DataFrame], DataFrame]]:
        columns = [utc_midnight(F.col(f"d.{c}")).alias(c) if c in spec.date_columns else F.col(f"d.{c}").alias(c) for c in spec.column_names]
        key = [RECORD_KEY] if spec.personal else []
        return {
            ROWS: lambda decoded: decoded.where(F.col("d.status") == avro.OK).select(*columns, *RECORD_ID, *key),
            REJECTED: lambda decoded: decoded.where(F.col("d.status") == avro.FAILED).select(*RECORD_ID, "value", F.col("d.reason").alias("reason")),
        }

    return Decoding(decode, split)
