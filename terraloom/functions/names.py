"""Text columns of the flat tables: standard names, composed numbers, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing words that move to the front of a standard locality name, in the
# order the rules are applied.
TRAILING_WORDS = ["EAST", "WEST", "NORTH", "SOUTH", "UPPER", "LOWER", "CENTRAL"]
# The one city name that keeps its trailing CITY.
KEEP_CITY = "BRISBANE CITY"


def std_name(name: Column) -> Column:
    """Standard form of a locality name, for uniqueness checks.

    Each rule reads the original name, so rules never stack: when several
    match, the last one in rule order decides.  Rules in order: delete every
    apostrophe; delete every hyphen; delete every full stop; a name starting
    'ST ' has every 'ST ' spelt 'SAINT '; a name containing ' ST ' has each
    spelt ' SAINT '; a trailing direction or position word moves to the
    front; a trailing ' CITY' drops (except in BRISBANE CITY).  Matching is
    case-sensitive and untrimmed.
    """
    rules: list[tuple[Column, Column]] = [
        (F.instr(name, "'") > 0, F.replace(name, F.lit("'"), F.lit(""))),
        (F.instr(name, "-") > 0, F.replace(name, F.lit("-"), F.lit(""))),
        (F.instr(name, ".") > 0, F.replace(name, F.lit("."), F.lit(""))),
        (F.left(name, F.lit(3)) == "ST ", F.replace(name, F.lit("ST "), F.lit("SAINT "))),
        (name.like("% ST %"), F.replace(name, F.lit(" ST "), F.lit(" SAINT "))),
    ]
    for word in TRAILING_WORDS:
        n = len(word) + 1
        rules.append((F.right(name, F.lit(n)) == f" {word}",
                      F.concat(F.lit(f"{word} "), F.substring(name, F.lit(1), F.length(name) - n))))
    rules.append(((F.right(name, F.lit(5)) == " CITY") & (name != KEEP_CITY),
                  F.substring(name, F.lit(1), F.length(name) - 5)))
    out = name
    for cond, value in rules:  # later rules wrap earlier ones, so the last match wins
        out = F.when(cond, value).otherwise(out)
    return out


def compose(prefix: Column, number: Column, suffix: Column, type_name: Column | None = None) -> Column:
    """prefix||number||suffix, optionally led by a type name and a space.

    NULL parts count as empty; the result is trimmed and empty becomes NULL.
    """
    body = F.concat(F.coalesce(prefix, F.lit("")), F.coalesce(number.cast("string"), F.lit("")),
                    F.coalesce(suffix, F.lit("")))
    if type_name is not None:
        body = F.concat(F.coalesce(type_name, F.lit("")), F.lit(" "), body)
    text = F.trim(body)
    return F.when(text != "", text)


def street_label(name: Column, street_type: Column, suffix: Column) -> Column:
    """Street name, then its type and suffix when present, space separated."""
    return F.concat(name,
                    F.when(street_type.isNotNull(), F.concat(F.lit(" "), street_type)).otherwise(""),
                    F.when(suffix.isNotNull(), F.concat(F.lit(" "), suffix)).otherwise(""))


def address_label(flat: Column, level: Column, first: Column, last: Column, lot: Column,
                  street: Column) -> Column:
    """One-line address: '[flat, ][level, ]first[-last] street' or 'LOT n street'."""
    number = F.when(first.isNotNull(),
                    F.concat(first, F.when(last.isNotNull(), F.concat(F.lit("-"), last, F.lit(" ")))
                             .otherwise(" "))
                    ).when(lot.isNotNull(), F.concat(F.lit("LOT "), lot, F.lit(" "))).otherwise("")
    return F.concat(F.when(flat.isNotNull(), F.concat(flat, F.lit(", "))).otherwise(""),
                    F.when(level.isNotNull(), F.concat(level, F.lit(", "))).otherwise(""),
                    number, street)


def geocode_grade(type_name: Column) -> Column:
    """Reliability grade of a geocode type name: lower is more precise."""
    return (F.when(type_name == "GAP GEOCODE", 3)
            .when(type_name == "STREET LOCALITY", 4)
            .when(type_name == "LOCALITY", 5)
            .otherwise(2))


def release_version(d: Column) -> Column:
    """'yyyyMM' of the quarterly release a date falls in.

    Releases come out in February, May, August and November; a date belongs
    to the latest release month not after its own month, so January falls in
    the November before.
    """
    return F.date_format(F.add_months(F.trunc(F.add_months(d, -1), "quarter"), 1), "yyyyMM")


def previous_release(d: Column) -> Column:
    """The release three months before the date's release."""
    return F.date_format(F.add_months(F.trunc(F.add_months(d, -1), "quarter"), -2), "yyyyMM")
