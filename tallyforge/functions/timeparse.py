"""Event-time parsing: zone aliases, explicit offsets and UTC event dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common zone labels (compared after trimming spaces and lower-casing) and the zone id they stand for.
ZONE_ALIASES = {
    "": "UTC",
    "z": "UTC",
    "utc": "UTC",
    "gmt": "UTC",
    "est": "America/New_York",
}

# yyyy-MM-dd, optionally followed by 'T' or one space and HH:mm:ss with an
# optional fraction of up to 6 digits, optionally followed by 'Z' or +HH:MM / -HH:MM.
EVENT_TS_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Region ids of the time zone database that have no slash. Other labels without one are offsets or ambiguous abbreviations.
PLAIN_REGIONS = (
    "CET CST6CDT Cuba EET EST5EDT Egypt Eire GB GB-Eire GMT GMT0 Greenwich Hongkong Iceland Iran Israel Jamaica Japan Kwajalein "
    "Libya MET MST7MDT NZ NZ-CHAT Navajo PRC PST8PDT Poland Portugal ROK Singapore Turkey UCT UTC Universal W-SU WET Zulu"
).split()

MICROS_PER_DAY = 86_400_000_000


def zone_name(raw: Column) -> Column:
    """Map a raw zone label to a zone id; unknown labels pass through untouched."""
    key = F.lower(F.trim(raw))
    mapped = F.when(raw.isNull(), F.lit("UTC"))
    for alias, zone in ZONE_ALIASES.items():
        mapped = mapped.when(key == F.lit(alias), F.lit(zone))
    return mapped.otherwise(raw)


def event_time_utc(raw_ts: Column, raw_zone: Column | None = None) -> Column:
    """Parse event text to a UTC instant (``timestamp``), NULL when it cannot be read.

    An explicit ``Z`` or offset names the instant and the zone is ignored.
    Otherwise the text is a wall time (a bare date means midnight) in the
    aliased zone, UTC when no zone column is given. The cast resolves a
    repeated autumn hour to the earlier instant and moves a wall time inside
    a spring gap forward by the gap; it yields NULL for impossible dates and
    times and for unknown zones.

    The text is validated by one anchored ``rlike``, then completed and cast
    as a whole: reading it part by part makes the generated code of a
    projection too long for the JVM to compile.
    """
    text = raw_ts.cast("string")
    zone = zone_name(raw_zone) if raw_zone is not None else F.lit("UTC")
    known = F.when((zone.contains("/") & ~zone.rlike(r"^[\x00-\x20]|[\x00-\x20]\z")) | zone.isin(PLAIN_REGIONS), zone)
    midnight = F.when(F.length(text) == F.lit(10), F.lit("T00:00:00")).otherwise(F.lit(""))
    whole = F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), text).otherwise(F.concat(text, midnight, F.lit(" "), known))
    return F.when(text.rlike(EVENT_TS_PATTERN), whole.try_cast("timestamp"))


def event_date_of(ts_utc: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_utc) / F.lit(MICROS_PER_DAY)).cast("int"))
