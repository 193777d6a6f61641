"""DuckDB SQL fragments that define the export formats independently of the Spark code."""

from __future__ import annotations


def plain_field(expr: str) -> str:
    """Return SQL that formats an integer, decimal, boolean or date as a CSV field."""
    return f"coalesce({expr}::VARCHAR, '')"


def text(expr: str) -> str:
    """Return SQL that formats a string as a CSV field, quoting and escaping it as needed."""
    return (
        f"""CASE WHEN regexp_matches({expr}, '[,"\\n]') """
        f"""THEN '"' || replace({expr}, '"', '""') || '"' ELSE coalesce({expr}, '') END"""
    )


def timestamp_field(expr: str) -> str:
    """Return SQL that formats a timestamp as a CSV field."""
    formatted = f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
    return rf"coalesce(regexp_replace({formatted}, '(\.\d+?)0*$', '\1'), '')"


def float_field(expr: str, sql_type: str) -> str:
    """Return SQL that formats a FLOAT or DOUBLE as a CSV field.

    Uses the fewest digits that round-trip, in plain or scientific notation.
    """
    candidates = (
        f"[printf('%.' || places || 'e', {expr}::DOUBLE) FOR places IN range(1, 17)]"
    )
    shortest = (
        f"[form FOR form IN {candidates} IF try_cast(form AS {sql_type}) = {expr}][1]"
    )
    exponent = f"split_part({shortest}, 'e', 2)::INTEGER"
    return f"""CASE
        WHEN {expr} IS NULL THEN ''
        WHEN isnan({expr}) THEN 'NaN'
        WHEN isinf({expr}) THEN if({expr} > 0, 'Infinity', '-Infinity')
        WHEN {exponent} BETWEEN -3 AND 6 THEN {shortest}::DOUBLE::VARCHAR
        ELSE split_part({shortest}, 'e', 1) || 'E' || {exponent}
    END"""


def record(*fields: str) -> str:
    return f"concat_ws(',', {', '.join(fields)})"


def record_bytes(*fields: str) -> str:
    return f"(strlen({record(*fields)}) + 1)"


def flat_hour(timestamp: str) -> str:
    return f"coalesce(strftime({timestamp}, '%Y-%m-%d--%H'), 'unknown')"


def nested_hour(timestamp: str) -> str:
    return f"coalesce(strftime({timestamp}, '%Y-%m-%d/%H'), 'unknown')"


def block_number(key: str, block_size: int) -> str:
    return f"({key} // {block_size} - ({key} % {block_size} < 0)::INTEGER)"


def with_split_id(table: str, key: str) -> str:
    """Return a subquery of the rows with non-null keys, adding `split_id`.

    The split ID identifies one of 8 ranges between the minimum and maximum key.
    """
    return f"""(
        SELECT * EXCLUDE (distance, width),
            if(width = 0, 7, least(distance // greatest(width, 1), 7))::INTEGER AS split_id
        FROM (
            SELECT *, {key}::HUGEINT - min({key}) OVER () AS distance,
                (max({key}::HUGEINT) OVER () - min({key}) OVER ()) // 8 AS width
            FROM {table} WHERE {key} IS NOT NULL))"""


def with_idle_groups(partition_by: str) -> str:
    """Return a subquery that sessionizes record_feed, adding a nested `bucket` and `group_no`.

    Within each window partition, a gap of over five minutes starts a new group.
    """
    return f"""(
        SELECT *, sum(after_pause) OVER (PARTITION BY {partition_by} ORDER BY sent_at)::INTEGER AS group_no
        FROM (
            SELECT *, coalesce(
                sent_at - INTERVAL 5 MINUTE
                    > lag(sent_at) OVER (PARTITION BY {partition_by} ORDER BY sent_at),
                false)::INTEGER AS after_pause
            FROM (SELECT *, {nested_hour("sent_at")} AS bucket FROM record_feed)))"""


RECORD_FIELDS = (plain_field("id"), text("name"), text("value"))
ROUND_TRIP_TEXT_COLUMNS = "nullif(name, '') AS name, nullif(value, '') AS value"
LATEST_MESSAGES_SUBQUERY = """(
    SELECT * FROM record_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1)"""
