"""Column expressions over access events: outcomes, time parts, fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader result words that mean the door opened, and those that mean it did not.
GRANTED_WORDS = ("granted", "success", "allow")
DENIED_WORDS = ("denied", "failure", "rejected")

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def result_word(col: Column | str) -> Column:
    """Lower-cased, trimmed result text without one final full stop."""
    return F.regexp_replace(F.lower(F.trim(F.col(col) if isinstance(col, str) else col)), r"\.$", "")


def normalized_result(col: Column | str) -> Column:
    """'Granted', 'Denied' or null for results that are not recognised."""
    word = result_word(col)
    return (F.when(word.isin(*GRANTED_WORDS), F.lit("Granted"))
            .when(word.isin(*DENIED_WORDS), F.lit("Denied")))


def is_granted(col: str = "access_result") -> Column:
    return (F.col(col) == "Granted").cast("int")


def is_denied(col: str = "access_result") -> Column:
    return (F.col(col) == "Denied").cast("int")


def hour_of_day(ts: str = "ts") -> Column:
    return F.hour(ts)


def day_of_week(ts: str = "ts") -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def is_after_hours(ts: str = "ts") -> Column:
    """Outside 09:00-17:59 UTC."""
    return ~F.hour(ts).between(9, 17)


def fingerprint(ts: str = "ts", person: str = "person_id", door: str = "door_id") -> Column:
    """Hex SHA-256 of 'time_person_door', null parts as empty text."""
    text = F.concat(F.coalesce(F.date_format(ts, TIMESTAMP_TEXT), F.lit("")), F.lit("_"),
                    F.coalesce(F.col(person), F.lit("")), F.lit("_"),
                    F.coalesce(F.col(door), F.lit("")))
    return F.sha2(text, 256)


def epoch_micros(ts: str = "ts") -> Column:
    return F.unix_micros(F.col(ts))


def clean_id(col: str) -> Column:
    """Ids compared across tables: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def is_json_object(col: str) -> Column:
    """True when the text parses as a JSON object."""
    parsed = F.from_json(F.col(col), "map<string,string>", {"mode": "PERMISSIVE"})
    return F.col(col).isNotNull() & parsed.isNotNull() & F.trim(F.col(col)).startswith("{")
