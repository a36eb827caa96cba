"""Recovery of rejected messages whose fault can be mended without guessing.

Three faults are mended: a missing zone id, where the record's key names the zone; a number
sent as text, also with a decimal comma; and a reading time without 'T' or offset, which is UTC.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import messages as msg

REJECT_COLUMNS = ("partition", "offset", "key", "value", "reason")
#: A number in text form: digits, and a fraction after a point or a comma.
_NUMBER = r"^-?[0-9]+([.,][0-9]+)?\z"


def _filled(text: Column) -> Column:
    """The text, or null if it is blank."""
    return F.when(~text.rlike(r"(?U)^\s*\z"), text)


def mend(rejects: DataFrame) -> DataFrame:
    """The rejected messages that are valid once mended, with their fields and ``event_time``.

    ``rejects`` has the raw ``key`` and ``value`` and the ``reason`` of each rejection. A message
    with any other fault, or one more of them, gives no row.
    """
    objects = msg.decode(rejects.where("reason <> 'unparseable'"), keep=REJECT_COLUMNS)
    # Read as text, a field is null only if the message lacks it or says null.
    as_text = ", ".join(f"{f} string" for f in msg.FIELDS)
    rows = objects.withColumn("sent", F.from_json(F.col("value").cast("string"), as_text))
    sent, key = {f: F.col(f"sent.{f}") for f in msg.FIELDS}, F.col("key").cast("string")
    number = {f: F.trim(sent[f]) for f in msg.NUMBER_FIELDS}
    mended = {f: F.coalesce(f, F.when(number[f].rlike(_NUMBER), F.replace(number[f], F.lit(","), F.lit(".")).cast("double"))) for f in msg.NUMBER_FIELDS}
    # An id of another JSON type isn't missing: it stays null, which the next step finds.
    unnamed = sent["reef_id"].isNull() | (F.col("reef_id").isNotNull() & _filled(F.col("reef_id")).isNull())
    mended["reef_id"] = F.when(unnamed, F.when(F.is_valid_utf8(key), _filled(key))).otherwise(F.col("reef_id"))
    rows = msg.with_event_time(rows.withColumns(mended))
    wrong_type = reduce(or_, [sent[f].isNotNull() & F.col(f).isNull() for f in msg.FIELDS])
    usable = F.col("reef_id").isNotNull() & F.col("event_time").isNotNull() & F.col("sst_celsius").isNotNull() & ~F.isnan("sst_celsius")
    return rows.where(usable & ~wrong_type).select("partition", "offset", "reason", *msg.FIELDS, "event_time")
