"""Export settings: flat key-value strings that are validated before any data is read.

Names must match exactly, unknown names are ignored and whitespace is not trimmed. The README
describes each setting.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowferry.functions.clock import Layout
from rowferry.functions.numbers import INT_MAX, LONG_MAX, LONG_MIN
from rowferry.operators.layout import DEFAULT_WRITERS
from rowferry.operators.policy import RollingPolicy
from rowferry.plans.ranges import DEFAULT_KEY_MAX, DEFAULT_KEY_MIN, DEFAULT_SPLITS
from rowferry.sinks.export import DEFAULT_PREFIX, Export, check_prefix, check_suffix
from rowferry.sinks.formats import CSV, FileFormat
from rowferry.sources import jdbc
from rowferry.sources.tables import FileTable, Table
from rowferry.storage import Folder

Value = TypeVar("Value")

DEFAULT_SETTINGS_FILE = "application.properties"
DEFAULT_KEY = "id"

_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,19})")
_MILLISECOND = timedelta(milliseconds=1)
_LONGEST_DURATION = timedelta(days=36_500)


class SettingError(ValueError):
    """A setting is missing or malformed. The message omits the value, which may be a secret."""

    def __init__(self, setting: str, reason: str):
        super().__init__(f"the setting {setting!r} {reason}")
        self.setting = setting


class Settings:
    """String settings with typed accessors that raise `SettingError` for invalid values."""

    def __init__(self, values: Mapping[str, str]):
        self._values = dict(values)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str = DEFAULT_SETTINGS_FILE
    ) -> Settings:
        """Read a UTF-8 properties file. A path without a scheme refers to the local filesystem."""
        if re.match(r"[A-Za-z][\w+.-]*:/", str(path)):
            folder, _, name = str(path).rpartition("/")
            content = Folder(spark, folder + "/").read_text(name)
        else:
            content = Path(path).read_text(encoding="utf-8")
        properties = spark._jvm.java.util.Properties()
        properties.load(spark._jvm.java.io.StringReader(content))
        return cls(properties)

    def get(self, name: str) -> str | None:
        return self._values.get(name)

    def required(self, name: str) -> str:
        if not self.get(name):
            raise SettingError(name, "is missing or empty")
        return self._values[name]

    def refuse(self, *names: str) -> None:
        """Reject settings that do not apply to a job instead of silently ignoring them."""
        for name in names:
            if name in self._values:
                raise SettingError(name, "does not apply to this job")

    def converted(
        self, name: str, converter: Callable[[str], Value], expected: str
    ) -> Value | None:
        """Return the converted value, or None if the setting is not set."""
        try:
            return converter(self._values[name]) if name in self._values else None
        except (ValueError, PySparkException):
            raise SettingError(name, f"must be {expected}") from None

    def checked(
        self,
        name: str,
        validator: Callable[[str], None],
        expected: str,
        default: str | None = None,
    ) -> str:
        """Return a validated string. The setting is required unless a default is given."""
        value = (
            self.required(name) if default is None else self._values.get(name, default)
        )
        self.converted(name, validator, expected)
        return value

    def choice(self, name: str, default: str, *alternatives: str) -> str:
        value = self._values.get(name, default)
        if value not in (default, *alternatives):
            raise SettingError(name, f"must be {' or '.join((default, *alternatives))}")
        return value

    def integer(
        self, name: str, default: int | None, lowest: int = 1, highest: int = INT_MAX
    ) -> int | None:
        if name not in self._values:
            return default
        match = _INTEGER.fullmatch(self._values[name])
        number = int(match[1] + match[2]) if match else None
        if number is None or not lowest <= number <= highest:
            raise SettingError(name, f"must be an integer from {lowest} to {highest}")
        return number

    def duration(self, name: str, default: timedelta) -> timedelta:
        """Parse a duration given in milliseconds."""
        max_millis = _LONGEST_DURATION // _MILLISECOND
        return (
            self.integer(name, default // _MILLISECOND, highest=max_millis)
            * _MILLISECOND
        )

    def schema(self) -> StructType | None:
        return self.converted(
            "schema", _parse_schema, "a list of column names and types"
        )

    def database(self) -> jdbc.Database:
        return jdbc.Database(
            url=self.checked("url", jdbc.check_url, "a JDBC URL"),
            driver=self.get("driver"),
            user=self.get("user"),
            password=self.get("password"),
            fetch_size=self.integer("fetch_size", jdbc.DEFAULT_FETCH_SIZE),
        )

    def table(self, spark: SparkSession) -> Table:
        """Return a lazy handle to `table` in the `url` database or the Parquet `table_folder`."""
        name = self.checked("table", jdbc.check_table_name, "an identifier")
        if self.get("table_folder") is None:
            subkey = self.checked("subkey", jdbc.check_column_name, "an identifier", "")
            subsplits = self.integer("subsplits", jdbc.DEFAULT_SUBSPLITS)
            return jdbc.DatabaseTable(
                spark, self.database(), name, subkey or None, subsplits
            )
        if self.get("url") is not None:
            raise SettingError("table_folder", "cannot be given together with url")
        self.refuse("subkey", "subsplits")
        return FileTable(spark, self.required("table_folder"), name)


@dataclass(frozen=True)
class Output:
    """The output path, file naming and file format of an export."""

    path: str
    prefix: str = DEFAULT_PREFIX
    suffix: str = CSV.suffix
    file_format: FileFormat = CSV

    @classmethod
    def parse(cls, settings: Settings, default_prefix: str = DEFAULT_PREFIX) -> Output:
        return cls(
            path=settings.required("path"),
            prefix=settings.checked(
                "prefix", check_prefix, "a visible name", default_prefix
            ),
            suffix=settings.checked(
                "suffix", check_suffix, "the end of a name", CSV.suffix
            ),
            file_format=settings.converted(
                "compression", CSV.compressed, "gzip or bzip2"
            )
            or CSV,
        )

    def open(self, spark: SparkSession) -> Export:
        return Export(
            spark, self.path, self.file_format, prefix=self.prefix, suffix=self.suffix
        )


@dataclass(frozen=True)
class ExportOptions:
    """Options for partitioning a table into key ranges, folders and files."""

    key: str = DEFAULT_KEY
    splits: int = DEFAULT_SPLITS
    writers: int = DEFAULT_WRITERS
    # If None, use the table's minimum and maximum key.
    bounds: tuple[int, int] | None = (DEFAULT_KEY_MIN, DEFAULT_KEY_MAX)
    ranges_at_once: int | None = None
    schema: StructType | None = None
    clock: str | None = None
    layout: Layout = Layout.NESTED
    rolling: RollingPolicy = RollingPolicy()

    @classmethod
    def parse(cls, settings: Settings) -> ExportOptions:
        """Validate the settings in field order and apply the defaults."""
        return cls(
            key=settings.checked(
                "key", jdbc.check_column_name, "an identifier", DEFAULT_KEY
            ),
            splits=settings.integer("splits", DEFAULT_SPLITS),
            writers=settings.integer("writers", DEFAULT_WRITERS),
            bounds=_parse_key_bounds(settings),
            ranges_at_once=settings.integer("ranges_at_once", None),
            schema=settings.schema(),
            clock=settings.get("clock"),
            layout=Layout[settings.choice("layout", "nested", "flat").upper()],
            rolling=RollingPolicy(
                settings.integer(
                    "roll_bytes", RollingPolicy.max_bytes, highest=LONG_MAX // 2
                ),
                settings.duration("roll_age", RollingPolicy.max_age),
                settings.duration("roll_idle", RollingPolicy.max_idle),
            ),
        )


def _parse_key_bounds(settings: Settings) -> tuple[int, int] | None:
    if settings.choice("bounds", "declared", "measured") == "measured":
        if settings.get("key_min") is not None or settings.get("key_max") is not None:
            raise SettingError(
                "bounds", "cannot be measured if key_min or key_max is given"
            )
        return None
    key_min = settings.integer("key_min", DEFAULT_KEY_MIN, LONG_MIN, LONG_MAX)
    key_max = settings.integer("key_max", DEFAULT_KEY_MAX, LONG_MIN, LONG_MAX - 1)
    if key_min > key_max:
        raise SettingError("key_max", "must not be smaller than key_min")
    return key_min, key_max


def _parse_schema(declaration: str) -> StructType:
    schema = StructType.fromDDL(declaration)
    if not isinstance(schema, StructType):
        raise ValueError("a single type is not a list of columns")
    return schema
