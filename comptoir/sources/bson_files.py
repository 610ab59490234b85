"""BSON documents as a Spark data source named ``bson``.

Document databases restore collections from files of BSON documents, one after the
other.  ``df.write.format("bson").mode("append").save(folder)`` writes such files,
one per task, and ``spark.read.format("bson").schema(...).load(folder)`` reads them.
Register the source once per session with :func:`register_bson`.

The marker file ``_SUCCESS`` lists the files of the tasks that were committed, so
what a failed attempt left behind is never read.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MARKER = "_SUCCESS"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Element types of the format, by their codes.
DOUBLE, TEXT, BOOLEAN, MOMENT, NULL, INT32, INT64 = 0x01, 0x02, 0x08, 0x09, 0x0A, 0x10, 0x12
FIXED = {DOUBLE: "<d", BOOLEAN: "<?", MOMENT: "<q", INT32: "<i", INT64: "<q"}


def encoded(row: dict, whole_numbers: dict[str, int]) -> bytes:
    """One document.  ``whole_numbers`` has the code of each integer field."""
    parts = []
    for name, value in row.items():
        if value is None:
            code, body = NULL, b""
        elif isinstance(value, str):
            text = value.encode()
            code, body = TEXT, struct.pack("<i", len(text) + 1) + text + b"\0"
        else:
            if isinstance(value, datetime):
                moment = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
                code, value = MOMENT, (moment - EPOCH) // timedelta(milliseconds=1)
            else:
                code = BOOLEAN if isinstance(value, bool) else DOUBLE if isinstance(value, float) else whole_numbers[name]
            body = struct.pack(FIXED[code], value)
        parts.append(bytes([code]) + name.encode() + b"\0" + body)
    inner = b"".join(parts)
    return struct.pack("<i", len(inner) + 5) + inner + b"\0"


def decoded(data: bytes) -> Iterator[dict]:
    """The documents that lie end to end in ``data``."""
    at = 0
    while at < len(data):
        end, row = at + struct.unpack_from("<i", data, at)[0], {}
        at += 4
        while data[at]:
            code, stop = data[at], data.index(b"\0", at + 1)
            name, at = data[at + 1:stop].decode(), stop + 1
            if code == NULL:
                row[name] = None
            elif code == TEXT:
                size = struct.unpack_from("<i", data, at)[0]
                row[name], at = data[at + 4:at + 3 + size].decode(), at + 4 + size
            else:
                value = struct.unpack_from(FIXED[code], data, at)[0]
                row[name] = EPOCH + timedelta(milliseconds=value) if code == MOMENT else value
                at += struct.calcsize(FIXED[code])
        yield row
        at = end


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class BsonWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, schema: StructType):
        self.folder = folder
        self.whole_numbers = {f.name: INT64 if f.dataType.typeName() == "long" else INT32 for f in schema}

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, folder = fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder)
        name = f"part-{uuid.uuid4().hex}.bson"
        with files.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                out.write(b"".join(encoded(row, self.whole_numbers) for row in batch.to_pylist()))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, folder = fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{MARKER}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


class BsonReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema

    def partitions(self) -> list[InputPartition]:
        files, folder = fs.FileSystem.from_uri(self.folder)
        with files.open_input_stream(f"{folder}/{MARKER}") as marker:
            return [InputPartition(f"{folder}/{name}") for name in json.loads(marker.read())]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:  # a folder without files
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        with files.open_input_stream(partition.value) as source:
            rows = [{f.name: row.get(f.name) for f in self.schema} for row in decoded(source.read())]
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(self.schema))


class BsonFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "bson"

    def writer(self, schema: StructType, overwrite: bool) -> BsonWriter:
        if overwrite:
            raise ValueError("bson folders are written once; use mode append and a new folder")
        return BsonWriter(self.options["path"], schema)

    def reader(self, schema: StructType) -> BsonReader:
        return BsonReader(self.options["path"], schema)


def register_bson(spark: SparkSession) -> None:
    """Make ``bson`` a format of this session."""
    spark.dataSource.register(BsonFiles)
