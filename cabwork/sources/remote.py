"""Fetching source files by URL onto shared storage, in parallel on executors.

A manifest DataFrame ``(url, path)`` is spread over tasks; each task streams
its files to their destination in chunks (never holding a file in memory),
writes under a temporary name and renames into place, so a half-fetched file
is never visible.  An error page is never taken for data: an HTTP or transfer
error fails the job after Spark's task retries or, if asked, is recorded with its URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FETCH_SCHEMA = "url string, path string, bytes bigint, status int, error string"
CHUNK_BYTES = 8 * 1024 * 1024


def fetch_files(manifest: DataFrame, tasks: int | None = None, timeout: float = 300.0,
                record_errors: bool = False) -> DataFrame:
    """Fetch every ``url`` of the manifest to its ``path``; one result row per file.

    ``tasks`` sets how many fetches run in parallel (default: the session's
    default parallelism, after a round-robin spread of the manifest).  With
    ``record_errors`` a file that can't be fetched gives a row with its ``error``, and the
    others are fetched all the same.  The
    task function is self-contained, so executors need no copy of this
    package to run it.
    """
    n = tasks or manifest.sparkSession.sparkContext.defaultParallelism
    chunk_bytes = CHUNK_BYTES

    def fetch(batches):
        import urllib.error
        import urllib.request
        import uuid

        import pandas as pd
        from pyarrow import fs as pafs

        def fetch_one(url, dest):
            if dest.startswith("file:"):
                dest = "file:///" + dest[5:].lstrip("/")
            if "://" in dest:
                filesystem, path = pafs.FileSystem.from_uri(dest)
            else:
                filesystem, path = pafs.LocalFileSystem(), dest
            parent = path.rsplit("/", 1)[0]
            filesystem.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{path.rsplit('/', 1)[-1]}.{uuid.uuid4().hex}.part"
            size = 0
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    status = getattr(resp, "status", None) or 200
                    with filesystem.open_output_stream(tmp) as out:
                        while chunk := resp.read(chunk_bytes):
                            out.write(chunk)
                            size += len(chunk)
            except urllib.error.HTTPError as err:
                raise RuntimeError(f"fetch failed: {url}: HTTP {err.code}") from err
            except (urllib.error.URLError, OSError) as err:
                raise RuntimeError(f"fetch failed: {url}: {err}") from err
            filesystem.move(tmp, path)
            return size, status

        for pdf in batches:
            rows = []
            for url, dest in zip(pdf["url"], pdf["path"]):
                try:
                    rows.append((url, dest, *fetch_one(url, dest), None))
                except RuntimeError as err:
                    if not record_errors:
                        raise
                    rows.append((url, dest, None, getattr(err.__cause__, "code", None), str(err)))
            yield pd.DataFrame(rows, columns=["url", "path", "bytes", "status", "error"]).astype(
                {"bytes": "Int64", "status": "Int32"})

    return manifest.select("url", "path").repartition(n).mapInPandas(fetch, FETCH_SCHEMA)
