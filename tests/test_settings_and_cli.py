"""Tests for settings files and the CLI."""

import json
from datetime import timedelta

import pytest
from rowferry.settings import ExportOptions, Output, SettingError, Settings

# The password is a dummy test value.
MINIMAL_SETTINGS = {
    "url": "jdbc:example://db",
    "password": "hush",
    "table": "t",
    "path": "out",
}
ROWS = [(0, "below", ""), (1, "a", "b,c"), (2, "x", "y")]


def parse(spark, values):
    settings = Settings(
        {name: value for name, value in values.items() if value is not None}
    )
    return settings.table(spark), Output.parse(settings), ExportOptions.parse(settings)


def test_defaults(spark):
    table, output, options = parse(spark, MINIMAL_SETTINGS)
    assert table.database.fetch_size == 10_000
    assert (output.prefix, output.suffix) == ("data", ".csv")
    assert (options.key, options.splits, options.writers) == ("id", 8, 4)
    assert options.bounds == (1, 10_000_000)
    assert options.rolling.max_bytes == 512 * 2**20
    assert (
        options.rolling.max_age == 3 * options.rolling.max_idle == timedelta(minutes=15)
    )


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("table", None),
        ("table", "t WHERE 1=1"),
        ("url", None),
        ("url", "hush@db"),
        ("table_folder", "beside a url"),
        ("fetch_size", "0"),
        ("path", ""),
        ("prefix", "_hidden"),
        ("suffix", "a/b"),
        ("compression", "rar"),
        ("key", "id;"),
        ("splits", "8 "),
        ("writers", "2147483648"),
        ("key_min", "1e3"),
        ("key_min", "9" * 5000),
        ("key_max", "0"),
        ("key_max", "9223372036854775807"),
        ("bounds", "guessed"),
        ("schema", "id nonsense"),
        ("schema", "bigint"),
        ("layout", "deep"),
        ("roll_age", "15 minutes"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_invalid_setting_is_reported_without_leaking_values(spark, setting, value):
    with pytest.raises(SettingError) as exc_info:
        parse(spark, {**MINIMAL_SETTINGS, setting: value})
    assert exc_info.value.setting == setting
    assert "hush" not in str(exc_info.value)


def test_settings_file_uses_java_properties_format(spark, tmp_path):
    settings_file = tmp_path / "job.properties"
    settings_file.write_text(
        "# note\na=1\na : 2\nb long \\\n    line\nc=\\u00e9é \n", encoding="utf-8"
    )
    for path in (str(settings_file), settings_file.as_uri()):
        settings = Settings.from_file(spark, path)
        assert [settings.get(name) for name in "abcd"] == [
            "2",
            "long line",
            "éé ",
            None,
        ]
