"""Decoding, validation, scoring and re-encoding of observation messages.

A message value is UTF-8 JSON with eight fields. Decoding keeps JSON types exact:
a field holding the wrong JSON type is null while the other fields stay filled, and a
value that is not one complete JSON object decodes to eight nulls.

Exact typing is done with native parses and no Python in the hot path. The *typed*
``from_json`` parse reads string fields as strings and number fields as doubles. A second
parse reads the number fields as text, which tells a JSON number from a JSON string and
the bare token ``NaN`` (a number, returned quoted) from the string ``"NaN"``. Neither
parse raises on a clean message, so clean messages cost two plain parses. A string field
is looked at again only when its text could come from a number, boolean, object or array;
those rare rows are parsed once more under the type that the text suggests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.config import DEFAULTS, PlanParams
from tidewater.functions.scoring import risk_score
from tidewater.functions.timefmt import event_time, is_strict_timestamp

STRING_FIELDS = ("reef_id", "name", "data_source", "timestamp")
NUMBER_FIELDS = ("lat", "lon", "sst_celsius", "bleaching_risk")
FIELDS = ("reef_id", "name", "lat", "lon", "sst_celsius", "bleaching_risk", "data_source", "timestamp")
FIELD_TYPES = {f: ("string" if f in STRING_FIELDS else "double") for f in FIELDS}
OBSERVATION_DDL = ", ".join(f"{f} {FIELD_TYPES[f]}" for f in FIELDS)

_CORRUPT = "_corrupt"
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true",
         "allowSingleQuotes": "false"}
_TYPED = ", ".join(f"`{f}` {FIELD_TYPES[f]}" for f in FIELDS) + f", {_CORRUPT} string"
_SWAPPED = ", ".join(f"`{f}` string" for f in NUMBER_FIELDS) + f", {_CORRUPT} string"
# Strings the JSON reader turns into non-finite doubles; as text they identify a JSON string.
_NON_FINITE_WORDS = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF"]
# How a bare non-finite number token comes back when read as text: quoted.
_BARE_NON_FINITE = ['"NaN"', '"Infinity"', '"-Infinity"']
# Text of a JSON number.
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _text(value: Column) -> Column:
    return value.cast("string")


def _parses(text: Column) -> tuple[Column, Column]:
    return F.from_json(text, _TYPED, _OPTS), F.from_json(text, _SWAPPED, _OPTS)


def _is_single_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else; the bare token NaN counts as a number."""
    # The text goes into an array before a mark that it can't hold, its own digest: what closes
    # the array early or adds elements changes the number of elements or the last of them.
    mark = F.md5(text.cast("binary"))
    finite = F.regexp_replace(text, r"(?<=[:\[,\s])NaN(?=[,\]}\s])", "0")
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    read = F.from_json(F.concat(F.lit("["), finite, F.lit(',"'), mark, F.lit('"]')), "array<string>", strict)
    return F.coalesce((F.size(read) == 2) & (F.get(read, F.lit(1)) == mark), F.lit(False))


def _is_object(text: Column, typed: Column, swapped: Column) -> Column:
    # A syntax error or a non-object top level nulls every field and sets the corrupt
    # column in the typed parse. A type error in a number field also sets it, but then the
    # swapped parse holds that field as text, which tells the two cases apart.
    numbers_as_text = F.coalesce(*[swapped[f] for f in NUMBER_FIELDS])
    syntax_error = typed[_CORRUPT].isNotNull() & numbers_as_text.isNull()
    # The reader stops after the first complete object and takes Infinity for a number. A text
    # whose first closing brace is its last character ends with the object; other texts, and
    # those with such a word, are read once more, strictly.
    suspect = (F.instr(text, "}") != F.length(text)) | text.contains("Inf") | text.contains("INF")
    ends_object = F.when(suspect, _is_single_value(text)).otherwise(F.lit(True))
    return F.coalesce(F.is_valid_utf8(text) & typed.isNotNull() & ~syntax_error & ends_object, F.lit(False))


def _string_is_number(typed: Column, swapped: Column, f: str, text: Column | None = None) -> Column:
    """True when a string field holds a JSON value that is not a string."""
    t = typed[f]
    bare = t.isin(*_BARE_NON_FINITE)
    looks = (t.rlike(_NUMBER_TEXT) | t.isin("true", "false", *_NON_FINITE_WORDS)
             | t.startswith("{") | t.startswith("["))
    # A value read under another JSON type is there only if it has that type.
    def reads_as(kind: str) -> Column:
        return F.from_json(text, f"`{f}` {kind}", _OPTS)[f].isNotNull()

    other = (F.when(t.rlike(_NUMBER_TEXT), reads_as("double"))
             .when(t.isin("true", "false"), reads_as("boolean"))
             .when(t.startswith("{"), reads_as("map<string,string>"))
             .when(t.startswith("["), reads_as("array<string>"))
             .otherwise(F.lit(False)))
    return bare | F.when(looks, F.coalesce(other, F.lit(False))).otherwise(F.lit(False))


def _number_is_string(typed: Column, swapped: Column, f: str) -> Column:
    # Present and non-null (the swapped parse has its text) but not a JSON number: the typed
    # parse failed, or it read a "NaN"-like string, whose text comes back unquoted. A bare
    # NaN token is a number, and comes back quoted from the swapped parse.
    non_finite = F.isnan(typed[f]) | (F.abs(typed[f]) == float("inf"))
    from_string = non_finite & ~swapped[f].startswith('"')
    return swapped[f].isNotNull() & (typed[f].isNull() | from_string)


def _field(typed: Column, swapped: Column, ok: Column, f: str, text: Column | None = None) -> Column:
    if f in STRING_FIELDS:
        keep = ok & ~F.coalesce(_string_is_number(typed, swapped, f, text), F.lit(False))
    else:
        keep = ok & ~F.coalesce(_number_is_string(typed, swapped, f), F.lit(False))
    return F.when(keep, typed[f]).otherwise(F.lit(None).cast(FIELD_TYPES[f]))


def _keep(raw: DataFrame, keep: tuple[str, ...] | None) -> tuple[str, ...]:
    if keep is not None:
        return keep
    return tuple(c for c in ("partition", "offset") if c in raw.columns)


def decode(raw: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Decode ``value`` into the eight typed observation fields, one row per message.

    ``keep`` names input columns to carry along (default: ``partition`` and ``offset``
    when present).
    """
    keep = _keep(raw, keep)
    text = _text(F.col("value"))
    typed, swapped = _parses(text)
    staged = raw.select(*keep, typed.alias("_t"), swapped.alias("_s"), text.alias("_text"))
    ok = _is_object(F.col("_text"), F.col("_t"), F.col("_s"))
    staged = staged.withColumn("_ok", ok)
    fields = [_field(F.col("_t"), F.col("_s"), F.col("_ok"), f, F.col("_text")).alias(f) for f in FIELDS]
    return _barrier(staged, keep, fields)


def _barrier(staged: DataFrame, keep: tuple[str, ...], fields: list[Column]) -> DataFrame:
    # The fields leave through a one-row generator. Filters on them (such as dropping
    # unkeyed messages) cannot be pushed below it, so the two JSON parses are evaluated
    # once per message instead of being copied into every predicate that uses a field.
    row = F.struct(*[F.col(c) for c in keep], *fields)
    return staged.select(F.inline(F.array(row)))


def drop_unkeyed(df: DataFrame) -> DataFrame:
    """Keep messages that carry a zone id (an empty string is still an id)."""
    return df.filter(F.col("reef_id").isNotNull())


def score(df: DataFrame, p: PlanParams = DEFAULTS) -> DataFrame:
    """Add the composite thermal risk score of each reading."""
    return df.withColumn("risk_score", risk_score(F.col("sst_celsius"), F.col("bleaching_risk"), p))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``, the instant the reading-time text names (null when it is not one)."""
    return df.withColumn("event_time", event_time(F.col("timestamp")))


def score_observations(raw: DataFrame, p: PlanParams = DEFAULTS, as_of=None,
                       keep: tuple[str, ...] | None = None) -> DataFrame:
    """Decode, drop unkeyed messages, score, and stamp with the processing time."""
    from tidewater.functions.scoring import stamp

    scored = score(drop_unkeyed(decode(raw, keep)), p)
    return stamp(scored, as_of)


REASONS = ("unparseable", "no_reef_id", "bad_field", "no_sst", "bad_timestamp")


def validate(raw: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Classify each message as valid or rejected with the first reason that applies.

    Output keeps ``keep`` columns, the raw ``value``, the decoded fields, ``valid`` and
    ``reason``.
    """
    keep = _keep(raw, keep)
    text = _text(F.col("value"))
    typed, swapped = _parses(text)
    staged = raw.select(*keep, "value", typed.alias("_t"), swapped.alias("_s"), text.alias("_text"))
    t, s = F.col("_t"), F.col("_s")
    staged = staged.withColumn("_ok", _is_object(F.col("_text"), t, s))
    ok = F.col("_ok")
    txt = F.col("_text")
    rid_is_number = F.coalesce(_string_is_number(t, s, "reef_id", txt), F.lit(False))
    no_reef_id = t["reef_id"].isNull() | (~rid_is_number & t["reef_id"].rlike(r"(?U)^\s*$"))
    bad = [F.coalesce(_string_is_number(t, s, f, txt), F.lit(False)) for f in STRING_FIELDS]
    bad += [F.coalesce(_number_is_string(t, s, f), F.lit(False)) for f in NUMBER_FIELDS]
    bad_field = bad[0]
    for b in bad[1:]:
        bad_field = bad_field | b
    fields = {f: _field(t, s, ok, f, txt) for f in FIELDS}
    no_sst = fields["sst_celsius"].isNull() | F.isnan(fields["sst_celsius"])
    bad_ts = ~is_strict_timestamp(fields["timestamp"])
    reason = (
        F.when(~ok, "unparseable")
        .when(no_reef_id, "no_reef_id")
        .when(bad_field, "bad_field")
        .when(no_sst, "no_sst")
        .when(bad_ts, "bad_timestamp")
    )
    out = _barrier(staged, (*keep, "value"), [*[c.alias(f) for f, c in fields.items()], reason.alias("reason")])
    return out.withColumn("valid", F.col("reason").isNull())


def _json_value(f: str) -> Column:
    c = F.col(f)
    if f in STRING_FIELDS:
        quoted = F.to_json(F.array(c))  # '["..."]' or '[null]', escaped as JSON
        return F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    # Java's shortest round-trip text; NaN and Infinity stay bare tokens, which decode
    # reads back as numbers (to_json would quote them and turn them into strings).
    return F.when(c.isNull(), F.lit("null")).otherwise(c.cast("string"))


def encode(df: DataFrame) -> Column:
    """The eight observation fields as one JSON object, nulls written as null.

    Decoding the result gives back the same eight values, NaN included.
    """
    parts = []
    for i, f in enumerate(FIELDS):
        parts += [F.lit(("{" if i == 0 else ",") + f'"{f}":'), _json_value(f)]
    return F.concat(*parts, F.lit("}"))


# DuckDB statement of the decoding, over a view ``reef_messages`` of the raw log: the same
# fields, JSON types checked per field; not-an-object, invalid UTF-8 and null values give
# eight nulls.
def _duck_string(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN json_extract_string(j, '$.{f}') END AS {f}"


def _duck_number(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') "
            f"THEN json_extract(j, '$.{f}')::DOUBLE END AS {f}")


DECODE_MESSAGES_SQL = f"""
WITH raw AS (
  SELECT "partition", "offset", TRY(decode(value)) AS s FROM reef_messages
), obj AS (
  SELECT "partition", "offset",
         CASE WHEN s IS NOT NULL AND s <> '' AND json_valid(s) THEN
              CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS j
  FROM raw
)
SELECT "partition", "offset",
  {", ".join(_duck_string(f) if f in STRING_FIELDS else _duck_number(f) for f in FIELDS)}
FROM obj
"""

# Keyed readings with their score; the score is formed in exact decimals and rounded half up.
SCORED_SQL = f"""
WITH d AS ({DECODE_MESSAGES_SQL})
SELECT d.*,
  CASE WHEN sst_celsius IS NULL OR isnan(sst_celsius) OR bleaching_risk IS NULL OR isnan(bleaching_risk) THEN 0.0
       ELSE round(0.4 * least(greatest((TRY_CAST(sst_celsius AS DECIMAL(20,8)) - 27) * 0.25, 0), 1)
                  + 0.6 * TRY_CAST(bleaching_risk AS DECIMAL(20,8)), 4)::DOUBLE END AS risk_score
FROM d WHERE reef_id IS NOT NULL
"""

SCORE_OBSERVATIONS_SQL = f"SELECT * FROM ({SCORED_SQL})"
