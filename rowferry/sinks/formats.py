"""Export file formats and the Spark options each needs for a lossless round trip."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from rowferry.functions.text import LOSSLESS_JSON_OPTIONS

# File extensions for the codecs that standard command-line tools can decompress.
COMPRESSION_SUFFIXES = {"gzip": ".gz", "bzip2": ".bz2"}


@dataclass(frozen=True)
class FileFormat:
    """Spark reader and writer configuration for a file format."""

    name: str
    suffix: str
    writer: str
    reader: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    compression_suffix: str = ""

    @property
    def holds_lines(self) -> bool:
        """Whether each row is written as a pre-serialized record terminated by a single LF."""
        return self.writer == "text"

    def compressed(self, codec: str) -> FileFormat:
        """Return a copy of this text format that compresses each file with `codec`."""
        if codec not in COMPRESSION_SUFFIXES:
            supported_codecs = " or ".join(COMPRESSION_SUFFIXES)
            raise ValueError(
                f"unknown compression format {codec!r}; use {supported_codecs}"
            )
        if self.writer not in ("text", "json"):
            raise ValueError(f"{self.name} files compress their own content")
        return replace(
            self,
            write_options={**self.write_options, "compression": codec},
            compression_suffix=COMPRESSION_SUFFIXES[codec],
        )


CSV = FileFormat(
    "csv",
    ".csv",
    writer="text",
    reader="csv",
    read_options={
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        # The default is NUL, which makes the reader drop NUL characters next to a quote.
        "charToEscapeQuoteEscaping": '"',
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
        "mode": "FAILFAST",
        "inputBufferSize": "65536",
    },
)

LINES = FileFormat(
    "lines", ".txt", writer="text", reader="text", read_options={"lineSep": "\n"}
)

JSON = FileFormat(
    "json",
    ".jsonl",
    writer="json",
    reader="json",
    write_options=LOSSLESS_JSON_OPTIONS,
    read_options={"lineSep": "\n", "mode": "FAILFAST"},
)

PARQUET = FileFormat("parquet", ".parquet", writer="parquet", reader="parquet")

# The short name 'avro' is registered only by an optional package; the class is always available.
_AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO = FileFormat("avro", ".avro", writer=_AVRO_CLASS, reader=_AVRO_CLASS)
