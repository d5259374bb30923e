"""Finding people who are registered as customers more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln import functions as kf
from kiln.operators.components import components
from kiln.sources.workspace import freeze


def duplicate_customers(cust: DataFrame, demographics: DataFrame) -> DataFrame:
    """Ids that seem to be one person: (customer_id, group_id, group_size).

    ``cust`` holds customer records, all of which count, and ``demographics`` the
    cleansed birth dates. Two ids are linked if they share a birth date under names that
    are equal or differ by one inserted, missing or replaced character; case and spaces
    don't matter. Linked ids form a group, named after its smallest.

    Names are not compared in pairs. Names that agree once the same position is left
    out differ there alone, so each links to the smallest id among them; a name that
    another gives by losing a character is found by a join. The rows grow with the
    letters of the names, however many people share a birth date. Records without an
    id, a name or a birth date are skipped.
    """
    name = F.upper(F.translate(F.concat("cst_firstname", "cst_lastname"), " ", "")).alias("name")
    records = cust.where("cst_id IS NOT NULL").select("cst_id", kf.match_key("cst_key").alias("number"), name).where("name IS NOT NULL")
    births = demographics.where("bdate IS NOT NULL").select(kf.match_key("cid").alias("number"), "bdate")
    held = freeze(records.distinct().join(births.distinct(), "number").select("bdate", "name", "cst_id").distinct(), "names-by-birth-date")
    names = held.groupBy("bdate", "name").agg(F.min("cst_id").alias("id"))
    alike = held.join(names, ["bdate", "name"]).select("cst_id", "id")

    places = F.sequence(F.lit(1), F.length("name"))
    without = F.transform(places, lambda at: F.concat(F.substr("name", F.lit(1), at - 1), F.substr("name", at + 1)))
    shorter = names.where("name <> ''").select("bdate", "id", F.posexplode(without).alias("place", "rest"))
    smallest = shorter.groupBy("bdate", "place", "rest").agg(F.min("id").alias("other"))
    replaced = shorter.join(smallest, ["bdate", "place", "rest"]).select("id", "other")
    missing = shorter.join(names.select("bdate", F.col("name").alias("rest"), F.col("id").alias("other")), ["bdate", "rest"]).select("id", "other")

    groups = components(alike.union(replaced).union(missing))
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"), "group_size")
