"""Suppliers of misspelt brands.

A name may be off by one edit per four letters, two at most.  If two texts are
``e`` edits apart and one is cut into ``e + 1`` pieces, at least one piece stands
unchanged in the other, moved by no more than ``e`` places.  Names therefore meet
by equality of a piece, and only those that share one are compared in full:
nothing within the allowed edits is missed, and no brand meets every supplier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rows import conform

LETTERS_PER_EDIT = 4
MAX_EDITS = 2


def _edits(length: Column) -> Column:
    return F.least(F.floor(length / LETTERS_PER_EDIT), F.lit(MAX_EDITS)).cast("int")


def _piece(number: Column, length: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of a piece of a name of this length."""
    pieces = _edits(length) + 1
    start, stop = F.floor(number * length / pieces), F.floor((number + 1) * length / pieces)
    return start.cast("int"), (stop - start).cast("int")


def _name_pieces(names: DataFrame) -> DataFrame:
    """(name, length, piece, part) of every known name."""
    length = F.length("name")
    start, size = _piece(F.col("piece"), F.col("length"))
    return names.select("*", length.alias("length"), F.explode(F.sequence(F.lit(0), _edits(length))).alias("piece")).withColumn(
        "part", F.substring("name", start + 1, size))


def _searched_pieces(texts: DataFrame) -> DataFrame:
    """(text, length, piece, part) for every name length and place at which a piece could stand in the text."""
    own = F.length("text")
    lengths = texts.select("text", F.explode(F.sequence(F.greatest(own - MAX_EDITS, F.lit(1)), own + MAX_EDITS)).alias("length")).where(
        F.abs(own - F.col("length")) <= _edits(F.col("length")))
    edits = _edits(F.col("length"))
    places = lengths.select("*", F.explode(F.sequence(F.lit(0), edits)).alias("piece")).select(
        "*", F.explode(F.sequence(-edits, edits)).alias("moved"))
    start, size = _piece(F.col("piece"), F.col("length"))
    at = start + F.col("moved")
    return places.where((at >= 0) & (at + size <= own)).select(
        "text", "length", "piece", F.substring("text", at + 1, size).alias("part")).distinct()


def similar_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """All pairs (text, name, edits) of distinct non-empty texts and names within the allowed edits of the name."""
    candidates = _searched_pieces(texts).join(_name_pieces(names), ["length", "piece", "part"]).select("text", "name", "length").distinct()
    return candidates.withColumn("edits", F.levenshtein("text", "name")).where(
        F.col("edits") <= _edits(F.col("length"))).select("text", "name", "edits")


def fuzzy_supplier_match(brands: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The supplier whose name is closest to each distinct brand, ignoring case and outer spaces.

    A supplier goes by its whole name and by the first word of it.  Of equally
    close ones the smallest supplier_id counts; a brand that resembles none has
    NULLs.
    """
    whole = F.upper(F.trim("supplier_name"))
    known = suppliers.select("supplier_id", F.explode(F.array_distinct(F.array(whole, F.split_part(whole, F.lit(" "), F.lit(1))))).alias("name"))
    wanted = brands.select("brand").distinct().withColumn("text", F.upper(F.trim("brand")))
    pairs = similar_names(wanted.where("text <> ''").select("text").distinct(), known.where("name <> ''").select("name").distinct())
    best = pairs.join(known, "name").groupBy("text").agg(F.min(F.struct("edits", "supplier_id")).alias("best"))
    return conform(wanted.join(best, "text", "left").select("brand", "best.supplier_id", "best.edits"),
                   "brand string, supplier_id bigint, edits int")
