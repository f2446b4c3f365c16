"""Looked-up tracks as one wide table whose columns are the fields that the responses carry.

The fields are found in the data, so a field nobody declared becomes a column. Only the response that counts for an id is
looked at: fields of replaced responses leave no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.plans.lookups import with_track_info
from tracklink.sources.responses import hold_numbers, latest_by_seq, parse_valid_body, release_numbers, typed_fields

#: JSON types by the beginning of a variant's schema; all others are numbers.
TYPES = {"ARRAY": "array", "BOOLEAN": "boolean", "OBJECT": "object", "STRING": "string"}
ASKED = "asked_mbid"


def track_objects(calls: DataFrame) -> DataFrame:
    """(mbid, fields) from the latest usable lookup of each id: (key, value as text, JSON type), NULL for null values."""
    usable = with_track_info(calls).filter((F.col("status") == 200) & F.col("info").isNotNull())
    latest = latest_by_seq(usable, ["mbid"], ["seq", "body"])
    held = parse_valid_body(hold_numbers(F.col("body")), "track string").getField("track")

    def kind(field):
        found = F.when(field["kind"] == "VOID", F.lit(None))
        for begins, name in TYPES.items():
            found = found.when(field["kind"].startswith(begins), name)
        return found

    # Held numbers are marked strings until they are released.
    fields = F.transform(typed_fields(held), lambda f: F.struct(
        f["key"].alias("key"), release_numbers(f["value"]).alias("value"),
        F.when((f["kind"] == "STRING") & (release_numbers(f["value"]) != f["value"]), "number").otherwise(kind(f)).alias("type")))
    return latest.select("mbid", fields.alias("fields"))


def field_report(objects: DataFrame) -> DataFrame:
    """For each field that occurs: the ids with a value, and the JSON types of these values in alphabetical order."""
    return objects.select(F.explode("fields").alias("f")).groupBy(F.col("f.key").alias("field")).agg(
        F.count("f.type").alias("filled"), F.array_join(F.array_sort(F.collect_set("f.type")), ",").alias("json_types"))


def column_names(fields: list[str]) -> dict[str, str]:
    """A column for each field. Names that Spark can't tell apart, as they differ only in case, get a number."""
    taken, names = {ASKED}, {}
    for field in sorted(fields):
        name, number = field or "_", 1
        while name.lower() in taken:
            number += 1
            name = f"{field}_{number}"
        taken.add(name.lower())
        names[field] = name
    return names


def as_table(objects: DataFrame, report: DataFrame) -> DataFrame:
    """One row per id, with a text column for each field of the report; NULL where the field is absent or null."""
    # One row per column of the result.
    names = column_names([r["field"] for r in report.select("field").collect()])
    by_key = objects.select(F.col("mbid").alias(ASKED), F.map_from_entries(F.transform(
        "fields", lambda f: F.struct(f["key"], f["value"]))).alias("by_key"))
    return by_key.select(ASKED, *[F.try_element_at("by_key", F.lit(field)).alias(name) for field, name in names.items()])
