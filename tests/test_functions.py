"""Column functions on hand-made strings, against plain Python versions of
the same rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from caskmart.functions.columns import invoice_of, name_key, point_lat, point_lon, upper_trim

POINTS = [
    "POINT (-93.61 41.59)", "POINT(-93.61 41.59)", "point ( -93 41 )", "Point\t(1.5\t-2.25)",
    "POINT EMPTY", "POINT (1 2 3)", "POINT (a b)", "POINT (-93.61, 41.59)", "", "POINT (.5 +7.)",
    "  POINT (10 20)  ", "LINESTRING (1 2, 3 4)",
]


def parse_point(text: str):
    number = r"[-+]?(?:\d+\.?\d*|\.\d+)"
    m = re.fullmatch(rf"\s*POINT\s*\(\s*({number})\s+({number})\s*\)\s*", text, flags=re.IGNORECASE)
    return (float(m.group(1)), float(m.group(2))) if m else (None, None)


def test_point_parsing(spark):
    df = spark.createDataFrame([(p,) for p in POINTS], "loc string")
    got = {r.loc: (r.lon, r.lat) for r in df.select("loc", point_lon("loc").alias("lon"),
                                                     point_lat("loc").alias("lat")).collect()}
    for p in POINTS:
        assert got[p] == parse_point(p), p


NAMES = ["Corner Store", "  corner   store ", "CORNER\tSTORE", "Café Ñandú", "CAFÉ  ÑANDÚ ", "", "   ", None]


def test_name_key(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = [r.k for r in df.select(name_key("name").alias("k")).collect()]
    want = [None if n is None else re.sub(r"\s+", " ", n).strip().upper() for n in NAMES]
    assert got == want


def test_upper_trim_keeps_null(spark):
    df = spark.createDataFrame([(" polk ",), (None,)], "c string")
    assert [r.k for r in df.select(upper_trim("c").alias("k")).collect()] == ["POLK", None]


@pytest.mark.parametrize("line_id, invoice", [
    ("INV-10000012300004", "INV-100000123"),
    ("INV-100012300002", "INV-1000123"),
    ("INV-12345", None),
    ("INV-ABC1234567", None),
    ("X-10000012300004", None),
    (None, None),
])
def test_invoice_of(spark, line_id, invoice):
    df = spark.createDataFrame([(line_id,)], "id string")
    assert df.select(invoice_of("id").alias("i")).collect()[0].i == invoice
