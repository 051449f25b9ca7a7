"""Code-list lookups.

The release decodes every code through `authority_codes`, one table holding
all code lists, each named by `aut_table`.  A list may carry exact repeats or
a code with two names; lookups take each code once, with its smallest name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_list(codes: DataFrame, aut_table: str, prefix: str = "") -> DataFrame:
    """One row per code of one list: (code, name, description).

    Code lists are fixed-size reference data (tens of rows per list), so the
    result is marked for broadcast; it never grows with the address tables.
    """
    out = (codes.filter(F.col("aut_table") == aut_table)
           .groupBy("code")
           .agg(F.min("name").alias("name"), F.min("description").alias("description")))
    if prefix:
        out = out.select(F.col("code").alias(f"{prefix}code"),
                         F.col("name").alias(f"{prefix}name"),
                         F.col("description").alias(f"{prefix}description"))
    return F.broadcast(out)


def decode(df: DataFrame, column: str, codes: DataFrame, aut_table: str,
           name_as: str, how: str = "left", cast_code: str | None = None) -> DataFrame:
    """Add the name of `column`'s code from one code list as `name_as`.

    `how="inner"` drops rows whose code is unknown; `"left"` gives NULL.
    """
    lookup = code_list(codes, aut_table).select(
        F.col("code").alias("__code"), F.col("name").alias(name_as))
    key: Column = F.col(column).cast(cast_code) if cast_code else F.col(column)
    return (df.join(lookup, key == F.col("__code"), how).drop("__code"))
