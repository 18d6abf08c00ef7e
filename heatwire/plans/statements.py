"""DuckDB SQL fragments for the inputs and transformations shared by the result queries."""

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'


def floor_to(time_expr: str, step: int | str) -> str:
    return f"({time_expr} - ({time_expr} % {step} + {step}) % {step})"


def parse_valid_lines(source: str) -> str:
    """Build SQL that parses each ``line`` of ``source`` as a reading and drops invalid rows."""
    return f"""
        SELECT * FROM (
            SELECT *, split_part(line, ',', 1) AS id,
                   {integer("split_part(line, ',', 2)")} AS epoch_s,
                   {decimal("split_part(line, ',', 3)")} AS temperature
            FROM {source}
        ) WHERE epoch_s IS NOT NULL AND temperature IS NOT NULL"""


def parse_csv_records(source: str, whole_time: bool = False) -> str:
    """Build SQL that parses each CSV ``line`` into ``id``, ``time_s`` and ``temperature`` and drops invalid rows."""
    record_pattern = ",".join([_CSV_FIELD_PATTERN] * 3)
    return f"""
        SELECT * FROM (
            SELECT *, f[1] AS id, {(integer if whole_time else decimal)("f[2]")} AS time_s,
                   {decimal("f[3]")} AS temperature
            FROM (
                SELECT *, list_transform(
                    [{", ".join(f"regexp_extract(line, '^{record_pattern}$', {group})" for group in (1, 2, 3))}],
                    lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)) AS f
                FROM {source}
            )
        ) WHERE id <> '' AND time_s IS NOT NULL AND temperature IS NOT NULL"""


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_INTEGER_PATTERN}') THEN try_cast({text} AS BIGINT) END"


def decimal(text: str) -> str:
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def split_text(text: str, separator: str) -> str:
    """Build an expression that splits ``text`` on ``separator`` and drops trailing empty tokens."""
    trimmed = f"rtrim({text}, '{separator}')"
    return f"if({text} <> '' AND {trimmed} = '', [], string_split({trimmed}, '{separator}'))"


def clocked(source: str) -> str:
    """Build SQL that adds ``clock``, the maximum event time among rows that arrived earlier."""
    return f"""
        SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM ({source})"""


def filter_within_delay(source: str, delay_s: int) -> str:
    return f"SELECT * FROM ({clocked(source)}) WHERE clock IS NULL OR epoch_s >= clock - {delay_s}"


def with_previous(source: str) -> str:
    return f"SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature FROM ({source})"


def moving_average(source: str) -> str:
    return f"""
        SELECT seq, id, epoch_s, count(*) OVER recent AS n, avg(temperature) OVER recent AS avg_temperature
        FROM ({source}) WINDOW recent AS (PARTITION BY id ORDER BY epoch_s, seq ROWS 2 PRECEDING)"""


def mean_changes(source: str) -> str:
    return f"""
        WITH means AS (
            SELECT seq, id, avg(temperature) OVER arrivals AS added,
                   avg(temperature) OVER (arrivals ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS retracted
            FROM ({source}) WINDOW arrivals AS (PARTITION BY id ORDER BY seq)
            QUALIFY retracted IS NULL OR abs(temperature - retracted) > 1e-9
        )
        SELECT seq, id, true AS is_add, added AS avg_temperature FROM means
        UNION ALL
        SELECT seq, id, false, retracted FROM means WHERE retracted IS NOT NULL"""


VALID_READINGS = "SELECT * FROM readings WHERE id IS NOT NULL AND epoch_s IS NOT NULL AND isfinite(temperature)"
PARSED_READINGS = parse_valid_lines("sensor_lines")
PEAK_AGGS = "max(temperature) AS max_temperature, arg_max(epoch_s, seq) AS last_epoch_s"
# Only correct for temperatures that do not need scientific notation.
READING_TEXT = "'SourceReading(' || id || ',' || epoch_s || ',' || temperature || ')'"

# DuckDB replaces invalid bytes with "?", so an invalid payload only decodes correctly if it has no literal "?".
TOPIC_TEXTS = """(
    SELECT DISTINCT partition_no, msg_offset, appended_at,
           coalesce(try(decode(payload)), replace(decode(payload, 'replace'), '?', chr(65533))) AS line
    FROM sensor_topic)"""
VALID_TOPIC_TEXTS = """(
    SELECT DISTINCT partition_no, msg_offset, appended_at, try(decode(payload)) AS line FROM sensor_topic)"""
