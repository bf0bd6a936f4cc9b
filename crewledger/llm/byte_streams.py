"""Stream the raw bytes of arbitrarily large files to Python, using Spark's file systems and credentials.

Spark's binary file source loads a whole file into one row. The text source streams instead, and decodes nothing if the
file extension is registered with Hadoop's passthrough codec, which also keeps each file in a single task. Rejoining the
lines with the separator restores the original bytes.
"""

import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Any byte would work. This one starts every Zstandard frame, so no chunk of an archive is longer than one record.
_SEPARATOR = b"("


def read_file_chunks(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read files under ``path`` with the given ``extension`` as chunk rows to pass directly to :func:`iter_file_streams`."""
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": extension,
        # The shaded Hadoop client bundled with Spark renames this config key.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
    }
    lines_df = spark.read.options(**passthrough_options).text(
        path, lineSep=_SEPARATOR.decode(), pathGlobFilter=f"*{extension}"
    )
    file_size_expr = "IF(_metadata.file_block_start = 0, _metadata.file_size, raise_error('A file was split')) AS file_size"
    return lines_df.selectExpr(
        "_metadata.file_path", file_size_expr, "binary(value) AS piece"
    )


def iter_file_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, "ArrivingFile"]]:
    """Yield the path and byte stream of each file in a task. Read each stream before advancing to the next."""
    for (path, size), file_chunks in groupby(_chunks(batches), itemgetter(0)):
        yield path, ArrivingFile(map(itemgetter(1), file_chunks), size)


class ArrivingFile:
    """A file-like reader over a chunk stream of known ``size``. Supports seeking back to any bytes still buffered."""

    def __init__(self, chunks: Iterator[bytes], size: int):
        self._chunks, self._size = chunks, size
        self._held = bytearray()
        self._start = 0
        self._position = 0

    def tell(self) -> int:
        """Return the current read position."""
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Set and return the read position. No data is fetched until the next read."""
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def read(self, size: int) -> bytes:
        """Read ``size`` bytes, or fewer at end of file. Bytes missing from the stream are zero-filled."""
        end = max(min(self._position + size, self._size), self._position)
        while (n_missing := end - self._start - len(self._held)) > 0:
            self._held += next(self._chunks, None) or bytes(n_missing)
        content, self._position = (
            self._held[self._position - self._start : end - self._start],
            end,
        )
        return bytes(content)

    def forget_before(self, offset: int) -> None:
        """Discard buffered bytes before ``offset``. The stream must already have been read up to that offset."""
        del self._held[: offset - self._start]
        self._start = offset


def _chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        offsets = [0, *path_runs.run_ends.to_pylist()]
        joined_chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["piece"].cast(pa.binary())),
            _SEPARATOR,
        )
        for path, start, content in zip(path_runs.values, offsets, joined_chunks):
            yield (
                path.as_py(),
                batch["file_size"][start].as_py(),
            ), content.as_py() + _SEPARATOR
