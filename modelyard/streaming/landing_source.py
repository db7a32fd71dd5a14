"""A streaming source of the file versions in a folder: new files, and files replaced in place.

Spark's own file source knows a file by its path and never reads it again. This one knows a
version by path, modification time and size. Each look at the folder that finds new versions
writes them as one numbered entry of a log, and the stream's offset is the number of entries. So
an offset stays small, and a restart finds exactly the versions that weren't taken in yet.

    spark.dataSource.register(LandingFolder)
    spark.readStream.format("landing_folder").option("path", folder).option("log", log).load()
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; Spark writes local ones with one slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


class LandingFolder(DataSource):
    """Options: ``path``, the folder with all its subfolders, and ``log``, a folder that driver
    and executors share and no other stream uses. Names that start with . or _ are left out."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return "file_path string, modified_ts timestamp, size_bytes long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FileVersions(self.options["path"].rstrip("/"), self.options["log"].rstrip("/"))


@dataclass
class Entry(InputPartition):
    """One entry of the log."""

    number: int


class FileVersions(DataSourceStreamReader):
    def __init__(self, folder: str, log: str):
        self.folder, self.log = folder, log
        self.known: dict[str, list[int]] | None = None
        self.entries = 0

    def _read_entry(self, number: int) -> list[tuple[str, int, int]]:
        system, log = file_system(self.log)
        with system.open_input_stream(f"{log}/{number}.json") as f:
            return json.loads(f.read())

    def _recover(self) -> None:
        """The newest logged version of each file."""
        system, log = file_system(self.log)
        system.create_dir(log, recursive=True)
        found = system.get_file_info(fs.FileSelector(log))
        self.entries = sum(f.base_name.removesuffix(".json").isdigit() for f in found)
        self.known = {name: version for n in range(1, self.entries + 1) for name, *version in self._read_entry(n)}

    def _append(self, versions: list[tuple[str, int, int]]) -> None:
        """Write the next entry; it appears whole or not at all."""
        system, log = file_system(self.log)
        unfinished = f"{log}/.{uuid.uuid4().hex}"
        with system.open_output_stream(unfinished) as f:
            f.write(json.dumps(versions).encode())
        system.move(unfinished, f"{log}/{self.entries + 1}.json")
        self.entries += 1

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        if self.known is None:
            self._recover()
        system, folder = file_system(self.folder)
        new = []
        for f in system.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True)):
            name = f.path.removeprefix(folder).lstrip("/")
            if f.type != fs.FileType.File or any(part.startswith((".", "_")) for part in name.split("/")):
                continue
            version = [f.mtime_ns // 1_000_000, f.size]  # Spark knows times to the millisecond
            if self.known.get(name) != version:
                new.append((name, *version))
                self.known[name] = version
        if new:
            self._append(sorted(new))
        return {"entries": self.entries}

    def partitions(self, start: dict, end: dict) -> list[Entry]:
        return [Entry(n) for n in range(start["entries"] + 1, end["entries"] + 1)]

    def read(self, partition: Entry) -> Iterator[tuple]:
        for name, milliseconds, size in self._read_entry(partition.number):
            yield f"{self.folder}/{name}", dt.datetime.fromtimestamp(milliseconds / 1000, dt.timezone.utc), size

    def commit(self, end: dict) -> None:
        pass
