"""Turn raw JSON request bodies into typed payload rows, entirely with built-in expressions.

A body parses when it is one JSON object with no repeated key, no bare
NaN/Infinity, no key outside the 17 payload fields, all four required fields
present and non-null, and every field of an accepted type:

* string fields take JSON strings only;
* scores take numbers, numeric strings and booleans (true = 1.0);
* ``feedback_boolean`` takes booleans, the numbers 0 and 1, and the strings
  true/false/yes/no/on/off/t/f/y/n/1/0 in any case;
* ``timestamp`` takes ISO-8601 text (``T`` or space, zone optional, a bare
  date meaning midnight) or Unix seconds as a number or numeric string
  (milliseconds above 2e10). Zoneless text is read as UTC; the sent text is
  kept in ``timestamp_text`` for the UTC check.

A failed body gives ``parse_ok = false`` and NULL in every field.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelink.schemas import PAYLOAD_FIELDS, REQUIRED_FIELDS, STRING_FIELDS

_TRUE_WORDS = ["true", "yes", "on", "t", "y", "1"]
_FALSE_WORDS = ["false", "no", "off", "f", "n", "0"]
_NUMERIC_TEXT = r"(?i)\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*\z"
ISO_TIMESTAMP = (
    r"\A(\d{4})-(\d{2})-(\d{2})"
    r"(?:[Tt ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,6})\d*)?)?"
    r"(Z|z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)
# Seconds from 1970 to the start of year 1 and to the end of year 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_800
_NUMERIC_TYPES = r"\A(?:BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))\z"


def _vtype(name: str) -> Column:
    return F.col(f"_t_{name}")


_STAGED = {"string": "_s", "double": "_d", "boolean": "_b"}


def _vval(name: str, target: str) -> Column:
    """The field's value as ``target``, read from the column staged for it."""
    return F.col(f"{_STAGED[target]}_{name}")


def _stage_values(name: str) -> list[Column]:
    v = F.col(f"_v_{name}")
    cols = [F.try_variant_get(v, "$", "string").alias(f"_s_{name}")]
    if name not in STRING_FIELDS:
        cols.append(F.try_variant_get(v, "$", "double").alias(f"_d_{name}"))
        cols.append(F.try_variant_get(v, "$", "boolean").alias(f"_b_{name}"))
    return cols


def _is_null(name: str) -> Column:
    return F.col(f"_v_{name}").isNull() | (_vtype(name) == "VOID")


def _is_number(name: str) -> Column:
    return F.col(f"_n_{name}")


def _string_field(name: str) -> tuple[Column, Column]:
    ok = _is_null(name) | (_vtype(name) == "STRING")
    return ok, F.when(_vtype(name) == "STRING", _vval(name, "string"))


def _number_of_text(name: str) -> Column:
    """Numeric text as a number; a signed ``nan``, which a cast does not take, is NaN too."""
    return F.coalesce(F.expr(f"try_cast(trim(_s_{name}) AS double)"), F.lit(float("nan")))


def _score_field(name: str) -> tuple[Column, Column]:
    text = _vval(name, "string")
    numeric_text = (_vtype(name) == "STRING") & text.rlike(_NUMERIC_TEXT)
    value = (
        F.when(_is_number(name), _vval(name, "double"))
        .when(_vtype(name) == "BOOLEAN", F.when(_vval(name, "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(numeric_text, _number_of_text(name))
    )
    ok = _is_null(name) | _is_number(name) | (_vtype(name) == "BOOLEAN") | numeric_text
    return ok, value


def _bool_field(name: str) -> tuple[Column, Column]:
    text = F.lower(_vval(name, "string"))
    number = _vval(name, "double")
    is_str = _vtype(name) == "STRING"
    value = (
        F.when(_vtype(name) == "BOOLEAN", _vval(name, "boolean"))
        .when(_is_number(name) & number.isin(0.0, 1.0), number == 1.0)
        .when(is_str & text.isin(*_TRUE_WORDS), F.lit(True))
        .when(is_str & text.isin(*_FALSE_WORDS), F.lit(False))
    )
    ok = (
        _is_null(name)
        | (_vtype(name) == "BOOLEAN")
        | (_is_number(name) & number.isin(0.0, 1.0))
        | (is_str & (text.isin(*_TRUE_WORDS) | text.isin(*_FALSE_WORDS)))
    )
    return ok, value


def _epoch_micros(seconds: Column) -> Column:
    """Unix seconds (milliseconds when above 2e10 in magnitude) as microseconds; NULL outside the years 1 to 9999."""
    scaled = F.when(F.abs(seconds) > F.lit(2e10), seconds / F.lit(1000)).otherwise(seconds)
    micros = F.round(scaled * F.lit(1_000_000))
    return F.when((scaled >= FIRST_SECOND) & (scaled < LAST_SECOND), micros.try_cast("long"))


def iso_zone_offset_seconds(text: Column) -> Column:
    """Zone offset in seconds of ISO text; NULL when the text carries no zone."""
    return _zone_seconds(F.regexp_extract(text, ISO_TIMESTAMP, 8))


def iso_parts(text: Column) -> Column:
    """The eight ISO groups of ``text`` as an array (empty strings for absent parts), or NULL."""
    joined = F.regexp_replace(text, ISO_TIMESTAMP, "$1|$2|$3|$4|$5|$6|$7|$8")
    return F.when(text.rlike(ISO_TIMESTAMP), F.split(joined, r"\|"))


def _zone_seconds(zone: Column) -> Column:
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(digits, 2, 2).cast("int")
    minutes = F.coalesce(F.nullif(F.substring(digits, 4, 2), F.lit("")).cast("int"), F.lit(0))
    return (
        F.when(zone.isNull() | (zone == ""), F.lit(None).cast("int"))
        .when(F.upper(zone) == "Z", F.lit(0))
        .otherwise(sign * (hours * 3600 + minutes * 60))
    )


def _iso_micros(parts: Column) -> Column:
    def g(i: int) -> Column:
        return F.get(parts, i - 1)

    def num(i: int) -> Column:
        return F.coalesce(F.nullif(g(i), F.lit("")).cast("int"), F.lit(0))

    hour, minute, second = num(4), num(5), num(6)
    frac = F.coalesce(F.rpad(F.nullif(g(7), F.lit("")), 6, "0").cast("long"), F.lit(0))
    offset = F.coalesce(_zone_seconds(g(8)), F.lit(0))
    valid_clock = (hour < 24) & (minute < 60) & (second < 60) & (F.abs(offset) < 86400)
    day = F.unix_date(F.try_to_date(F.concat_ws("-", g(1), g(2), g(3)), "yyyy-MM-dd"))
    micros = (
        day.cast("long") * F.lit(86_400_000_000)
        + (hour * 3600 + minute * 60 + second - offset).cast("long") * F.lit(1_000_000)
        + frac
    )
    possible_zone = ~F.coalesce(g(8), F.lit("")).rlike(r"\d{2}:?[6-9]\d\z")
    in_range = (micros >= FIRST_SECOND * 1_000_000) & (micros < LAST_SECOND * 1_000_000)  # also after the shift to UTC
    return F.when(parts.isNotNull() & valid_clock & day.isNotNull() & possible_zone & in_range, micros)


def _timestamp_field(name: str) -> tuple[Column, Column, Column]:
    text = _vval(name, "string")
    is_str = _vtype(name) == "STRING"
    numeric_text = is_str & text.rlike(_NUMERIC_TEXT)
    iso = is_str & F.col("_iso_timestamp").isNotNull()
    micros = (
        F.when(_is_number(name), _epoch_micros(_vval(name, "double")))
        .when(numeric_text, _epoch_micros(_number_of_text(name)))
        .when(iso, _iso_micros(F.col("_iso_timestamp")))
    )
    ok = micros.isNotNull()
    return ok, F.timestamp_micros(micros), F.when(is_str, text)


@lru_cache(maxsize=1)
def _field_columns() -> tuple:
    """The column expressions of every parse stage, built once per process.

    They refer to columns by name only, so one set serves every input; this
    saves thousands of JVM round trips per job.
    """
    fields = []
    for name in PAYLOAD_FIELDS:
        v = F.try_element_at(F.col("_obj"), F.lit(name))
        fields += [v.alias(f"_v_{name}"), F.schema_of_variant(v).alias(f"_t_{name}")]
    unknown = F.size(F.array_except(F.map_keys(F.col("_obj")), F.array(*[F.lit(n) for n in PAYLOAD_FIELDS]))) > 0
    staged = []
    for name in PAYLOAD_FIELDS:
        staged += _stage_values(name)
        if name not in STRING_FIELDS:
            staged.append(_vtype(name).rlike(_NUMERIC_TYPES).alias(f"_n_{name}"))
    iso_text = F.when(_vtype("timestamp") == "STRING", F.try_variant_get(F.col("_v_timestamp"), "$", "string"))
    staged.append(iso_parts(iso_text).alias("_iso_timestamp"))
    oks, vals = [], []
    ts_text = None
    for name in PAYLOAD_FIELDS:
        if name in STRING_FIELDS:
            ok, val = _string_field(name)
        elif name == "feedback_boolean":
            ok, val = _bool_field(name)
        elif name == "timestamp":
            ok, val, ts_text = _timestamp_field(name)
            ok = ok | _is_null(name)
        else:
            ok, val = _score_field(name)
        if name in REQUIRED_FIELDS:
            ok = ok & ~_is_null(name)
        oks.append(F.coalesce(ok, F.lit(False)).alias(f"_ok_{name}"))
        vals.append(val.alias(f"_val_{name}"))
    # One array test instead of a 19-way AND: filters on parse_ok get pushed
    # into this projection, and a deep AND/OR tree there makes the optimizer's
    # boolean simplification explode.
    field_checks = F.array(*[F.col(f"_ok_{name}") for name in PAYLOAD_FIELDS])
    parse_ok = F.col("_is_obj") & ~F.col("_unknown") & ~F.array_contains(field_checks, False)
    outputs = [F.when(F.col("parse_ok"), F.col(f"_val_{name}")).alias(name) for name in PAYLOAD_FIELDS + ["timestamp_text"]]
    return (
        F.col("_obj").isNotNull().alias("_is_obj"),
        unknown.alias("_unknown"),
        tuple(fields),
        tuple(staged),
        tuple(oks),
        tuple(vals),
        ts_text.alias("_val_timestamp_text"),
        F.coalesce(parse_ok, F.lit(False)).alias("parse_ok"),
        tuple(outputs),
    )


def json_object(body: Column) -> Column:
    """The fields of a text that is one JSON object and nothing else; NULL for any other text."""
    # The parser stops after the first value. As the first of exactly two
    # elements, the second being a hash of the body, nothing can follow it.
    mark = F.sha2(body, 256)
    framed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(framed, "$[1]", "string") == mark
    return F.when(alone, F.try_variant_get(framed, "$[0]", "map<string,variant>"))


def trace_time(text: Column) -> Column:
    """The instant that an ISO-8601 text names; no zone means UTC, and a text that names none gives NULL."""
    return F.timestamp_micros(_iso_micros(iso_parts(text)))


def parse_payloads(requests: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("request_seq",)) -> DataFrame:
    """Parse each request body; output ``keep`` columns, ``parse_ok`` and the typed payload."""
    is_obj, unknown, fields, staged, oks, vals, ts_text, parse_ok, outputs = _field_columns()
    stage1 = requests.select(*keep, json_object(F.col(body_col)).alias("_obj"))
    # Each stage names its results so that later stages reference columns
    # instead of re-evaluating the expressions that produced them.
    stage2 = stage1.select(*keep, is_obj, unknown, *fields)
    stage2 = stage2.select("*", *staged)
    stage3 = stage2.select(*keep, "_is_obj", "_unknown", *oks, *vals, ts_text)
    stage4 = stage3.select(*keep, parse_ok, *[f"_val_{name}" for name in PAYLOAD_FIELDS], "_val_timestamp_text")
    ordered = list(keep) + ["parse_ok"] + PAYLOAD_FIELDS[:13] + ["timestamp_text"] + PAYLOAD_FIELDS[13:]
    return stage4.select(*keep, "parse_ok", *outputs).select(*ordered)
