"""A database of reports as a Spark data source, addressed by format and options.

    spark.dataSource.register(report_database("/shared/reports"))
    df.write.format("report_database").options(database="city", report="plates").mode("overwrite").save()
    spark.read.format("report_database").options(database="city", report="plates").load()

Where the databases lie is fixed when the source is registered, so jobs name
only a database and a report.  Every task writes one Parquet file.  Once all
tasks are done, a commit that lists their files makes the result visible; a
failed or stopped write shows nothing, and readers of the commit before aren't
disturbed.  The folder may be on any file system that Arrow opens and all
executors share.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class _Report:
    """The files of one report and its commits, numbered from 1."""

    def __init__(self, root: str, options: dict[str, str]):
        missing = [name for name in ("database", "report") if not options.get(name)]
        if missing:
            raise ValueError(f"the report database needs the option(s) {', '.join(missing)}")
        if any(part in ("", ".", "..") or "/" in part for part in (options["database"], options["report"])):
            raise ValueError("databases and reports have plain names")
        self.files, base = fs.FileSystem.from_uri(root)
        self.folder = posixpath.join(base, options["database"], options["report"])

    def _commits(self) -> list[str]:
        found = self.files.get_file_info(fs.FileSelector(f"{self.folder}/commits", allow_not_found=True))
        return sorted(f.path for f in found if f.path.endswith(".json"))

    def current(self) -> dict | None:
        """Schema and files of the last commit, or nothing if there is none."""
        commits = self._commits()
        if not commits:
            return None
        with self.files.open_input_stream(commits[-1]) as stream:
            return json.loads(stream.read())

    def commit(self, schema: str, names: list[str]) -> None:
        """Makes these files the report; the commit appears under its name only when it is complete."""
        commits = self._commits()
        number = int(posixpath.basename(commits[-1])[: -len(".json")]) + 1 if commits else 1
        self.files.create_dir(f"{self.folder}/commits")
        unfinished = f"{self.folder}/commits/{uuid.uuid4().hex}.unfinished"
        with self.files.open_output_stream(unfinished) as stream:
            stream.write(json.dumps({"schema": schema, "files": names}).encode())
        self.files.move(unfinished, f"{self.folder}/commits/{number:012d}.json")


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


class _Writer(DataSourceArrowWriter):
    def __init__(self, root: str, options: dict[str, str], schema: StructType, overwrite: bool):
        self.root, self.options, self.schema, self.overwrite = root, options, schema.json(), overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        report, name, writer = _Report(self.root, self.options), f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if batch.num_rows:
                if writer is None:
                    report.files.create_dir(f"{report.folder}/files")
                    writer = pq.ParquetWriter(f"{report.folder}/files/{name}", batch.schema, filesystem=report.files)
                writer.write_batch(batch)
        if writer is None:
            return _Written(None)
        writer.close()
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        report = _Report(self.root, self.options)
        before = None if self.overwrite else report.current()
        names = [m.name for m in messages if m is not None and m.name]
        report.commit(self.schema, [*(before["files"] if before else []), *names])

    def abort(self, messages: list[_Written | None]) -> None:
        """Removes the files that this write had finished; no commit names them."""
        report = _Report(self.root, self.options)
        for message in messages:
            if message is not None and message.name:
                report.files.delete_file(f"{report.folder}/files/{message.name}")


class _Reader(DataSourceReader):
    def __init__(self, root: str, options: dict[str, str], schema: StructType):
        self.root, self.options, self.schema = root, options, schema

    def partitions(self) -> list[InputPartition]:
        current = _Report(self.root, self.options).current()
        return [InputPartition(name) for name in current["files"]] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        report, schema = _Report(self.root, self.options), to_arrow_schema(self.schema)
        with report.files.open_input_file(f"{report.folder}/files/{partition.value}") as stream:
            for batch in pq.ParquetFile(stream).iter_batches(columns=schema.names):
                yield from pa.Table.from_batches([batch]).select(schema.names).cast(schema).to_batches()


class _ReportDatabase(DataSource):
    root = ""

    @classmethod
    def name(cls) -> str:
        return "report_database"

    def schema(self) -> StructType:
        current = _Report(self.root, self.options).current()
        if current is None:
            raise ValueError(f"no report {self.options['report']!r} in the database {self.options['database']!r}")
        return StructType.fromJson(json.loads(current["schema"]))

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(self.root, dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        return _Writer(self.root, dict(self.options), schema, overwrite)


def report_database(root: str) -> type[DataSource]:
    """The data source over the databases under ``root``, to be registered with a session."""
    return type("ReportDatabase", (_ReportDatabase,), {"root": root.rstrip("/")})
