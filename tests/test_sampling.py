"""Laws of the cumulative weight shares used for nested subsamples."""

from __future__ import annotations

from collections import defaultdict

from wavelake.operators.sampling import filter_fraction, weighted_fractions


def _rows(spark):
    data = []
    for s in range(5):
        for i in range(40 * (s + 1)):
            w = None if i % 17 == 3 else float(1 + (i * 7 + s) % 5) / 2
            data.append((f"s{s}" if s < 4 else None, f"u{s}-{i}", w, w, w))
    data.append(("tiny", "t1", 2.0, 2.0, 2.0))
    return spark.createDataFrame(data, "stratum_uid string, student_uid string, w_literacy_student_final double, w_math_student_final double, w_science_student_final double")


def test_shares_are_running_weight_shares(spark):
    df = _rows(spark)
    f = weighted_fractions(df, buckets=4).join(df, "student_uid").collect()
    by = defaultdict(list)
    for r in f:
        if r["w_literacy_student_final"] is None:
            assert r["f_literacy"] is None
        else:
            by[r["stratum_uid"]].append((r["f_literacy"], r["w_literacy_student_final"]))
    for rows in by.values():
        rows.sort()
        total = sum(w for _, w in rows)
        run = 0.0
        for share, w in rows:
            run += w
            assert abs(share - run / total) < 1e-12
        assert rows[-1][0] == 1.0


def test_domains_draw_independent_orders(spark):
    df = _rows(spark)
    f = weighted_fractions(df, buckets=4).collect()
    assert any(r["f_literacy"] != r["f_math"] for r in f if r["f_literacy"] is not None)


def test_shares_do_not_depend_on_partitioning_or_buckets(spark):
    df = _rows(spark)
    a = {r["student_uid"]: r["f_science"] for r in weighted_fractions(df, buckets=1).collect()}
    b = {r["student_uid"]: r["f_science"] for r in weighted_fractions(df.repartition(5), buckets=16).collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-12 for k in a)


def test_subsamples_are_nested(spark):
    f = weighted_fractions(_rows(spark), buckets=4)
    small = {r["student_uid"] for r in filter_fraction(f, 0.3).collect()}
    large = {r["student_uid"] for r in filter_fraction(f, 0.6).collect()}
    assert small <= large
