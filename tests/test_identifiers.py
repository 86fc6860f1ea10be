"""Countries, areas and regions from lookup sheets, with rows worked out by hand.

The sheets and records are made up for the tests.
"""

from __future__ import annotations

import pytest

from wavelake import CYCLES
from wavelake.operators import identifiers
from wavelake.sources.tables import LOOKUP_SCHEMAS, Lookups


@pytest.fixture(scope="module")
def sheets(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sheets"))

    def codes(**by_cycle):
        return tuple(by_cycle.get(f"c{c}") for c in CYCLES)

    rows = {
        "country_names": [("ARB", "Arbora", None, None), ("ARB", "Arbora (old)", None, None), ("BEL", "Belvia", None, None), ("BLN", "North Belvia", None, None), (None, "Nowhere", None, None)],
        "economies": [("BLN", "Belvia North", "BEL"), ("BLN", "second listing", "ARB"), ("BLS", None, "BEL"), ("XXX", "Parentless", None)],
        "subnations": [
            ("BEL", "BEL-N", "North", *codes(c2000="0101", c2003="0102")),
            ("BEL", "BEL-X", "Other", *codes(c2000="0101")),
            ("BEL", "BEL-M", "North", *codes(c2006="0103")),
            ("BEL", None, "South", *codes(c2000="0104")),
        ],
        "strata_lists": [(2000, "Coast", "s1"), (2003, "Coast", "s1"), (2000, "Hills", "s2")],
        "region_rules": [
            (2, "North", None, None, None, None, "North again"),
            (1, "North", None, 2006, "Coast", None, "Inner north"),
            (3, "South", 2000, None, None, "fr", None),
        ],
    }
    for name, some in rows.items():
        spark.createDataFrame(some, LOOKUP_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return Lookups(spark, folder, tuple(rows))


def test_countries_and_economies(sheets):
    got = {tuple(r) for r in identifiers.area_codes(sheets).collect()}
    assert got == {
        ("ARB", "ARB", "Arbora", "Arbora"),
        ("BEL", "BEL", "Belvia", "Belvia"),
        ("BLN", "BEL", "Belvia", "Belvia North"),
        ("BLS", "BEL", "Belvia", "Belvia"),
        ("XXX", None, None, "Parentless"),
    }


def test_first_listing_of_an_area_code_wins(sheets):
    got = {tuple(r) for r in identifiers.subnation_codes(sheets).select("_s_country", "_s_cycle", "_s_code", "_s_name").collect()}
    assert got == {("BEL", 2000, "0101", "North"), ("BEL", 2003, "0102", "North"), ("BEL", 2006, "0103", "North"), ("BEL", 2000, "0104", "South")}
    assert {tuple(r) for r in identifiers.region_codes(sheets).collect()} == {("North", "BEL-N"), ("Other", "BEL-X")}


def test_first_matching_region_rule_decides(spark, sheets):
    cases = [
        (2000, "North", "s2", "de", "Inner north"),
        (2000, "North", None, "de", "Inner north"),
        (2000, "North", "s1", "de", "North again"),  # its stratum is on the excluded list
        (2006, "North", "s2", "de", "North again"),
        (2000, "South", "s1", "de", "South"),
        (2000, "South", "s1", "fr", None),
        (2003, "South", "s1", "de", None),
        (2000, None, None, None, None),
    ]
    records = spark.createDataFrame(cases, "cycle int, subnation string, stratum string, lang_of_test string, expected string")
    got = identifiers.harmonize_regions(records, sheets).collect()
    assert len(got) == len(cases) and all(r.region == r.expected for r in got)


def test_open_regions_are_filled(spark):
    records = spark.createDataFrame(
        [("ARB", "Arbora", "Arbora", None), ("BEL", "Belvia", "Belvia", None), ("BEL", "Belvia", "Belvia North", "North")],
        "country_iso string, country string, economy string, region string",
    )
    got = sorted(r.region for r in identifiers.region_fallback(records).collect())
    assert got == ["Arbora", "Belvia: rest of the country", "North"]
