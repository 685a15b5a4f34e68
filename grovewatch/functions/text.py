"""Text helpers: zone slugs, parcel property strings, report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Turkish letters folded before lower-casing so that file slugs stay ASCII
# for them: dotless i and dotted capital I to i/I, soft g to g/G.
SLUG_FROM = "ıİğĞ"
SLUG_TO = "iIgG"

# Letters folded to ASCII when matching names loosely (both cases).
FOLD_FROM = "çğıöşüÇĞİÖŞÜ"
FOLD_TO = "cgiosuCGIOSU"


def simple_lower(name: Column) -> Column:
    """Lower case letter by letter: capital I with a dot becomes a plain i, not two characters."""
    return F.lower(F.translate(name, "İ", "i"))


def zone_slug(name: Column) -> Column:
    """File slug of a zone name: Turkish i and g folded, then lower case."""
    return F.lower(F.translate(name, SLUG_FROM, SLUG_TO))


def slug_title(slug: Column) -> Column:
    """Title-case name recovered from a slug."""
    return F.initcap(slug)


def loose_name(name: Column) -> Column:
    """Name key for loose matching: trimmed, Turkish letters folded, lower case."""
    return F.lower(F.translate(F.trim(name), FOLD_FROM, FOLD_TO))


def parse_props(description: Column) -> Column:
    """Parse ``"k=v, k=v"`` into a map.

    Parts without ``=`` are ignored; each other part splits at its first
    ``=``; key and value are trimmed; a repeated key keeps its last value.
    NULL gives an empty map.
    """
    parts = F.filter(F.split(F.coalesce(description, F.lit("")), ","), lambda p: F.instr(p, "=") > 0)
    entries = F.transform(
        parts,
        lambda p: F.struct(
            F.trim(F.substring_index(p, "=", 1)).alias("k"),
            F.trim(F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("v"),
        ),
    )
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        entries,
        empty,
        lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, v: k != e["k"]), F.create_map(e["k"], e["v"])
        ),
    )


def props_class(props: Column, default: str = "Unknown") -> Column:
    c = F.element_at(props, F.lit("class"))
    return F.when(c.isNotNull() & (c != ""), c).otherwise(F.lit(default))


def fixed_with_separators(value: Column, decimals: int) -> Column:
    """``1,234.50`` style text; ``N/A`` for NULL."""
    return F.when(value.isNull(), F.lit("N/A")).otherwise(F.format_number(value, decimals))
