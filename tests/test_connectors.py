"""Reports through a connector that is told its target by options alone."""

from __future__ import annotations

import os

from civicpulse.plans import reports
from civicpulse.sources.exports import read_connector, write_connector


def register_collections(spark):
    """A small connector that keeps each collection as pickled rows in the folder its options name."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

    class Writer(DataSourceWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, iterator):
            import pickle
            import uuid

            name = uuid.uuid4().hex
            with open(f"{self.folder}/{name}", "wb") as file:
                pickle.dump([tuple(row) for row in iterator], file)
            message = WriterCommitMessage()
            message.name = name
            return message

        def commit(self, messages):
            with open(f"{self.folder}/current", "w") as file:
                file.write("\n".join(m.name for m in messages if m))

    class Reader(DataSourceReader):
        def __init__(self, folder):
            self.folder = folder

        def read(self, partition):
            import pickle

            for name in open(f"{self.folder}/current").read().split():
                with open(f"{self.folder}/{name}", "rb") as file:
                    yield from pickle.load(file)

    class Collections(DataSource):
        @classmethod
        def name(cls):
            return "collections"

        def schema(self):
            return "license_plate string, complaints long"

        def writer(self, schema, overwrite):
            assert overwrite
            return Writer(self.options["uri"])

        def reader(self, schema):
            return Reader(self.options["uri"])

    spark.dataSource.register(Collections)


def test_report_is_replaced_and_read_without_a_path(spark, scratch_dir):
    register_collections(spark)
    options = {"uri": os.path.join(scratch_dir, "plates")}
    os.makedirs(options["uri"])
    info = reports.PLATES.info
    for rows in ([("A1", 3), (None, 2)], [("007", 5)]):
        write_connector(spark.createDataFrame(rows, info.schema), "collections", options)
        found = read_connector(spark, "collections", options, info)
        assert found.schema.fieldNames() == info.schema.fieldNames()
        assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
