"""Dimension cleaning: current people, door attributes from names, safe names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portcullis.functions.events import clean_id
from portcullis.functions.text import name_key, sanitize_name


def latest_people(people: DataFrame) -> DataFrame:
    """The latest version (greatest updated_at) of each person, id trimmed and upper-cased."""
    cleaned = people.withColumn("person_id", clean_id("person_id"))
    latest = Window.partitionBy("person_id").orderBy(F.col("updated_at").desc())
    return (cleaned.withColumn("_version", F.row_number().over(latest))
            .where(F.col("_version") == 1).drop("_version"))


def capitalized(col: str) -> F.Column:
    """Trimmed, first letter upper case and the rest lower case; null stays null."""
    text = F.trim(F.col(col))
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def people_current(people: DataFrame) -> DataFrame:
    """Current person dimension with cleaned fields and rule violations."""
    latest = latest_people(people)
    violations = F.array_sort(F.array_compact(F.array(
        F.when(F.col("clearance_level").isNull() | ~F.col("clearance_level").between(1, 10),
               F.lit("clearance_range")),
        F.when(F.col("risk_score").isNotNull() & ~F.col("risk_score").between(0, 1), F.lit("risk_range")),
        F.when(F.col("is_visitor") & F.col("host_person_id").isNull(), F.lit("visitor_without_host")))))
    return latest.select(
        "person_id", "full_name", "badge_id", capitalized("department").alias("department"),
        F.when(F.col("clearance_level").between(1, 10), F.col("clearance_level")).alias("clearance_level"),
        "is_visitor", "host_person_id",
        F.when(F.col("risk_score").between(0, 1), F.col("risk_score")).alias("risk_score"),
        "updated_at", violations.alias("violations"))


def door_entry_exit_flags(doors: DataFrame) -> DataFrame:
    name = F.lower(F.col("door_name"))
    return doors.select("door_id", "door_name", name.contains("entrance").alias("is_entry"),
                        name.contains("exit").alias("is_exit"))


# Special door kinds and the name words (English and Japanese) that mark them.
SPECIAL_KINDS = {
    "emergency": ("fire exit", "emergency", "stairwell", "非常口", "非常"),
    "elevator": ("elevator", "lift", "エレベーター"),
    "parking": ("parking", "駐車場"),
    "loading": ("loading dock", "loading"),
    "turnstile": ("turnstile", "ゲート"),
    "entrance": ("entrance", "入口", "玄関"),
    "restricted": ("server room", "server", "vault", "lab door", "lab", "data center", "サーバー", "金庫", "研究室"),
}
# Japanese building names and the English word used for them.
BUILDING_WORDS = {"本館": "main", "東棟": "east", "西棟": "west", "北棟": "north", "南棟": "south", "新館": "annex"}


def _first_int(name: F.Column, patterns: list[tuple[str, int]]) -> F.Column:
    """The first pattern that matches gives its group 1 as an int, times the sign."""
    out = None
    for pattern, sign in patterns:
        found = F.regexp_extract(name, pattern, 1)
        value = F.when(found != "", found.cast("int") * sign)
        out = value if out is None else F.coalesce(out, value)
    return out


def door_attribute_inference(doors: DataFrame) -> DataFrame:
    """Building, floor, security level 1-10 and special flags from the free-text door name.

    The name is normalised first: NFKC (full-width letters and digits fold to
    ASCII), lower case, underscores as spaces, single spaces, trimmed.
    Floors: 'level -2', 'floor 13', '8f' / 'f6', '8階', 'l14', basements 'b1'
    (negative), ground 'g' (0), or the leading number of a 'floor-room' code
    such as '12-15'.  Building: 'bldg b' / 'building b', a Japanese building
    word, else the facility.  Security level: restricted rooms (server, vault,
    lab) at least 8, else the door's required clearance, clamped to 1-10.
    """
    from portcullis.functions.text import nfkc
    name = F.trim(F.regexp_replace(F.regexp_replace(F.lower(nfkc(F.col("door_name"))), "_", " "), r"\s+", " "))
    floor = F.coalesce(
        _first_int(name, [(r"level (-?\d+)", 1), (r"floor (\d+)", 1), (r"(\d+)階", 1), (r"\b(\d+)f\b", 1),
                          (r"\bf(\d+)\b", 1), (r"\bl(-?\d+)\b", 1), (r"\bb(\d+)(?:-\d+)?\b", -1),
                          (r"basement (\d+)", -1)]),
        F.when(name.rlike(r"\bg(-\d+)?\b|ground|地上"), F.lit(0)),
        _first_int(name, [(r"\b(\d+)-\d+\b", 1)]))
    building = F.regexp_extract(name, r"\b(?:bldg|building|tower)\.? ([a-z0-9]+)\b", 1)
    japanese = None
    for word, english in BUILDING_WORDS.items():
        hit = F.when(name.contains(word), F.lit(english))
        japanese = hit if japanese is None else F.coalesce(japanese, hit)
    kinds = {kind: F.lit(False) for kind in SPECIAL_KINDS}
    for kind, words in SPECIAL_KINDS.items():
        for word in words:
            kinds[kind] = kinds[kind] | name.contains(word)
    restricted = kinds["restricted"]
    level = F.when(restricted, F.greatest(F.lit(8), F.coalesce("required_clearance", F.lit(1)))).otherwise(
        F.coalesce("required_clearance", F.lit(1)))
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(kind)) for kind, cond in kinds.items()]))
    return doors.select(
        "door_id", "door_name",
        F.coalesce(F.nullif(building, F.lit("")), japanese, F.col("facility_id")).alias("building"),
        floor.alias("floor"),
        F.least(F.lit(10), F.greatest(F.lit(1), level)).cast("int").alias("security_level"),
        restricted.alias("is_high_security"), kinds["emergency"].alias("is_emergency"),
        flags.alias("special_flags"))


def name_sanitization(people: DataFrame) -> DataFrame:
    clean = sanitize_name(F.col("full_name"))
    return people.select("person_id", "updated_at", clean.alias("clean_name"),
                         (~F.coalesce(clean == F.col("full_name"), F.lit(False))).alias("changed"))


def entity_resolution(people: DataFrame) -> DataFrame:
    """Records with equal normalised names resolve to one individual."""
    pairs = people.select(name_key(F.col("full_name")).alias("name_key"),
                          clean_id("person_id").alias("person_id")).distinct()
    grouped = pairs.groupBy("name_key").agg(F.array_sort(F.collect_list("person_id")).alias("members"))
    return grouped.select("name_key", F.col("members")[0].alias("canonical_id"), "members",
                          F.least(F.lit(1.0), 0.8 + 0.1 * (F.size("members") - 1)).alias("confidence"))


def door_layout_counts(attributes: DataFrame) -> DataFrame:
    """Doors per (building, floor, security level) with each group's share of all doors."""
    counts = attributes.groupBy("building", "floor", "security_level").agg(F.count("*").alias("doors"))
    total = attributes.select(F.count("*")).scalar()
    return counts.withColumn("share", F.col("doors") / total)


def apply_resolution(edges: DataFrame, mapping: DataFrame, min_score: float = 0.8,
                     columns: tuple[str, ...] = ("src", "dst")) -> DataFrame:
    """Replace ids by their resolved id where the resolution score exceeds ``min_score``."""
    chosen = mapping.where(F.col("score") > min_score).select("from_id", "to_id")
    out = edges
    for col in columns:
        m = chosen.select(F.col("from_id").alias(f"_{col}_from"), F.col("to_id").alias(f"_{col}_to"))
        out = (out.join(m, out[col] == m[f"_{col}_from"], "left")
               .withColumn(col, F.coalesce(F.col(f"_{col}_to"), F.col(col))).drop(f"_{col}_from", f"_{col}_to"))
    return out
