"""Customers registered more than once: the registrations of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import functions as fx
from tessera.operators import linked_groups


def registrations(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Clean customers with each of their birthdates, as ``cst_id, first_name, last_name, birthdate``."""
    born = demographics.where("bdate is not null").select(fx.fold("cid").alias("number"), F.col("bdate").alias("birthdate"))
    return (customers.where("cst_id is not null").withColumn("number", fx.fold("cst_key")).join(born, "number")
            .select("cst_id", F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"), "birthdate")
            .distinct())


def same_person(people: DataFrame) -> DataFrame:
    """Group ``people(cst_id, first_name, last_name, birthdate)`` whose entries seem to be one person.

    Two entries match if birthdate and last name are equal and at most one character has to be inserted,
    deleted or replaced to make the first names equal. Letter case and outer spaces don't
    count, and an empty or missing name matches nothing. Chains of matches are one person. Returns ``cst_id, person_id``
    (the smallest id) and ``registrations`` for everyone with at least two.

    Entries are never compared in pairs. Names that differ in one replaced character are equal once
    it is blanked out at its position. A name with one character more is equal to the other once that
    is deleted. So each entry is listed under its blanked names, its own name and its shortened names, and
    everyone under one of these is linked to the smallest id there: as many links as letters, however
    common a name is."""
    first, last = fx.code("first_name"), fx.code("last_name")
    named = (people.select("cst_id", "birthdate", last.alias("last"), first.alias("first"))
             .where("birthdate is not null and last <> '' and first <> ''").distinct())
    position = F.explode(F.sequence(F.lit(1), F.length("first")))
    cut = named.withColumn("at", position).withColumn("short", F.concat(
        F.expr("left(first, at - 1)"), F.expr("substring(first, at + 1)")))
    own = ["cst_id", "birthdate", "last"]
    listed = (cut.select(*own, "at", "short", F.lit(False).alias("whole"))                      # one character blanked
              .unionAll(cut.select(*own, F.lit(0), "short", F.lit(False)))                      # one character deleted
              .unionAll(named.select(*own, F.lit(0), F.col("first"), F.lit(True))))
    place = ["birthdate", "last", "at", "short"]
    # A shortened name counts only where somebody has it as their whole name.
    heads = listed.where("at > 0 or whole").groupBy(*place).agg(F.min("cst_id").alias("head"))
    links = listed.join(heads, place).select(F.col("cst_id").alias("a"), F.col("head").alias("b"))
    people_of = linked_groups(links).select(F.col("node").alias("cst_id"), F.col("root").alias("person_id"))
    sizes = people_of.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations"))
    return people_of.join(sizes, "person_id").select("cst_id", "person_id", "registrations")
