"""A store of crawled pages: one HTML file per crawl, holding exactly its text.

Spark's text writer ends each file with a line feed, and its readers skip empty files, so
the store is a data source of its own.  Each task writes into a folder that readers don't see, and
the commit moves the folders of the tasks that succeeded into place; a task
that runs again leaves no second copy.  Each of these folders is read by one task.  A
file's path keeps the crawl's id and address.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

#: Names of folders and files are shorter than this on all usual file systems.
NAME_BYTES = 200


def page_path(page_id: int, url: str | None) -> str:
    """Path of a page in the store; long addresses take several folders."""
    text = "-" if url is None else "=" + quote(url, safe="")
    return f"{page_id}/" + "/".join(text[k : k + NAME_BYTES] for k in range(0, len(text), NAME_BYTES)) + ".html"


@dataclass
class Written(WriterCommitMessage):
    folder: str | None


class _Store:
    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def _store(self):
        from pyarrow.fs import FileSystem

        return FileSystem.from_uri(self.path)


class PageReader(_Store, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        from pyarrow.fs import FileSelector

        fs, base = self._store()
        return [InputPartition(f.base_name) for f in fs.get_file_info(FileSelector(base)) if f.base_name.startswith("part-")]

    def read(self, partition: InputPartition | None) -> Iterator[tuple[int, str | None, str]]:
        from pyarrow.fs import FileSelector, FileType

        if partition is None:  # an empty store
            return
        fs, base = self._store()
        folder = f"{base}/{partition.value}/"
        for found in fs.get_file_info(FileSelector(folder, recursive=True)):
            if found.type == FileType.File:
                page_id, _, address = found.path[len(folder) :].removesuffix(".html").partition("/")
                with fs.open_input_stream(found.path) as file:
                    html = file.read().decode(errors="replace")
                yield int(page_id), None if address == "-" else unquote(address.replace("/", "")[1:]), html


class PageWriter(_Store, DataSourceWriter):
    def write(self, iterator: Iterator[Row]) -> Written:
        fs, base = self._store()
        folder, made = f"part-{uuid.uuid4().hex}", set()
        for row in iterator:
            path = f"{base}/_writing/{folder}/{page_path(row.page_id, row.url)}"
            parent = path.rpartition("/")[0]
            if parent not in made:
                fs.create_dir(parent, recursive=True)
                made.add(parent)
            with fs.open_output_stream(path) as file:
                file.write(row.html.encode())
        return Written(folder if made else None)

    def commit(self, messages: list[Written | None]) -> None:
        fs, base = self._store()
        for message in messages:
            if message and message.folder:
                fs.move(f"{base}/_writing/{message.folder}", f"{base}/{message.folder}")

    def abort(self, messages: list[Written | None]) -> None:
        fs, base = self._store()
        for message in messages:
            if message and message.folder:
                fs.delete_dir(f"{base}/_writing/{message.folder}")


class PageStore(DataSource):
    @classmethod
    def name(cls) -> str:
        return "page_store"

    def schema(self) -> str:
        return "page_id bigint, url string, html string"

    def reader(self, schema) -> PageReader:
        return PageReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> PageWriter:
        return PageWriter(self.options["path"])


def write_pages(pages: DataFrame, path: str) -> None:
    """Add a file for every crawl with text; failed crawls, whose ``html`` is NULL, have none.

    ``path`` is absolute or a URI, on a file system that can rename folders.
    """
    pages.sparkSession.dataSource.register(PageStore)
    pages.where("html is not null").select("page_id", "url", "html").write.format("page_store").mode("append").save(path)


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``url`` and ``html``, character for character, of every file in the store."""
    spark.dataSource.register(PageStore)
    return spark.read.format("page_store").load(path)
