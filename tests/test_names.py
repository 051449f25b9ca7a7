"""Standard names, composed numbers, labels and release versions."""

import datetime as dt

from pyspark.sql import functions as F

from terraloom.functions import names as N


def test_std_name_last_matching_rule_wins(spark):
    rows = [("ST KILDA EAST",), ("O'CONNOR",), ("BRISBANE CITY",), ("PERTH CITY",), ("MOUNT ST THOMAS",),
            ("ST-JAMES",), ("PLAIN",), ("TRAILING EAST ",), ("KING'S NORTH",)]
    got = {r.n: r.s for r in spark.createDataFrame(rows, "n string")
           .select("n", N.std_name(F.col("n")).alias("s")).collect()}
    assert got["ST KILDA EAST"] == "EAST ST KILDA"      # direction rule wins over ST
    assert got["O'CONNOR"] == "OCONNOR"
    assert got["BRISBANE CITY"] == "BRISBANE CITY"
    assert got["PERTH CITY"] == "PERTH"
    assert got["MOUNT ST THOMAS"] == "MOUNT SAINT THOMAS"
    assert got["ST-JAMES"] == "STJAMES"
    assert got["PLAIN"] == "PLAIN"
    assert got["TRAILING EAST "] == "TRAILING EAST "   # untrimmed: no match
    assert got["KING'S NORTH"] == "NORTH KING'S"       # rules read the original name


def test_compose_and_address_label(spark):
    df = spark.createDataFrame([("UNIT", None, 3, "A", None, 12, None, None)],
                               "t string, p string, n int, s string, lp string, first int, last int, lot string")
    r = df.select(N.compose(F.col("p"), F.col("n"), F.col("s"), F.col("t")).alias("flat"),
                  N.compose(F.lit(None), F.lit(None).cast("int"), F.lit(None)).alias("empty"),
                  N.address_label(F.lit("UNIT 3A"), F.lit(None), F.lit("12"), F.lit(None), F.lit("7"),
                                  F.lit("MAIN STREET")).alias("a"),
                  N.address_label(F.lit(None), F.lit(None), F.lit(None), F.lit(None), F.lit("7"),
                                  F.lit("MAIN STREET")).alias("lot")).first()
    assert r.flat == "UNIT 3A"
    assert r.empty is None
    assert r.a == "UNIT 3A, 12 MAIN STREET"
    assert r.lot == "LOT 7 MAIN STREET"


def test_release_versions(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 31),), (dt.date(2026, 2, 1),), (dt.date(2026, 11, 30),)], "d date")
    got = [(r.v, r.p) for r in df.select(N.release_version(F.col("d")).alias("v"),
                                         N.previous_release(F.col("d")).alias("p")).collect()]
    assert got == [("202511", "202508"), ("202602", "202511"), ("202611", "202608")]
