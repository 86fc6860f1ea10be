"""Record-level queries agree with independent DuckDB statements of the same rules."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from helpers import assert_same_rows
from wavelake.plans import jobs
from wavelake.plans.reference_sql import reference_sql

QUERIES = {
    "select_aliased": jobs.select_aliased,
    "rescale_by_wave": jobs.rescale_by_wave,
    "recode_boolean": jobs.recode_boolean,
    "decode_ordinal": jobs.decode_ordinal,
    "ordinal_max": jobs.ordinal_max_levels,
    "relabel_levels": jobs.relabel_levels,
    "immigrant_generation": jobs.immigrant_generation,
    "unpivot": jobs.unpivot,
    "domain_catalog": jobs.domain_catalog,
    "normalize_ids": jobs.normalize_ids,
    "scan_lookups": jobs.scan_lookups,
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_every_statement_has_a_query():
    assert set(reference_sql()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("copy", ["medium", "odd"])
def test_query_matches_reference_sql(spark, request, name, copy):
    folder = request.getfixturevalue(copy)
    actual = QUERIES[name](spark, folder).collect()
    expected = duck(folder, reference_sql()[name])
    assert_same_rows(actual, expected)
