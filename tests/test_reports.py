"""Price trend, rate history and cleaning audit against plain versions, on small rows made up for the tests."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tabforge.operators.quantiles import grouped_medians
from tabforge.operators.relational import value_periods
from tabforge.plans import heart


def test_grouped_medians_equal_plain_ones(spark):
    rng = random.Random(8)
    rows = [(rng.choice("abc"), rng.choice([0.0, -3.5, 1e9, rng.gauss(0, 1), rng.randint(1, 9) / 8])) for _ in range(2000)] + [("d", 2.0), ("e", 1.0), ("e", 4.0)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    got = grouped_medians(spark.createDataFrame(rows, "key string, value double"), ["key"], "value").collect()
    assert {r["key"]: (r["n"], r["median"]) for r in got} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_periods_equal_plain_ones(spark):
    rng, start = random.Random(9), datetime(2024, 1, 1)
    rows = [(key, float(rng.choice([1, 1, 1, 2])), start + timedelta(hours=5 * i)) for key in "ab" for i in range(300)]
    want = []
    for key in "ab":
        own = [r for r in rows if r[0] == key]
        starts = [r for i, r in enumerate(own) if i == 0 or own[i - 1][1] != r[1]]
        want += [(*r, following[2] if following else None) for r, following in zip(starts, [*starts[1:], None])]
    rng.shuffle(rows)
    got = value_periods(spark.createDataFrame(rows, "key string, value double, at timestamp_ntz"), ["key"], "value", "at")
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[2])) == want


def page(**rates: str) -> str:
    rows = "".join(f"<tr><th>{band}</th><td>{rate}</td><td>1</td></tr>" for band, rate in rates.items())
    return '<table class="responsive-enabled"></table>' + f'<table class="responsive-enabled"><tr><th>Age</th></tr>{rows}</table>'


def test_a_returning_rate_starts_a_new_period(spark):
    def day(n):
        return datetime(2024, 1, n)

    pages = [(1, "u", day(1), page(x="10", y="5")), (2, "u", day(2), page(y="5")), (3, "u", day(3), page(x="10", y="5")), (4, "u", day(4), page(x="12")),
             (5, "u", day(5), page(x="99")), (6, "u", day(5), page(x="10")), (7, "U", day(1), page(x="10")), (8, "v", day(1), "no table")]
    got = heart.rate_history(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string"))
    assert sorted(map(tuple, got.collect())) == [("U", "x", 0.1, day(1), None), ("u", "x", 0.1, day(1), day(4)), ("u", "x", 0.1, day(5), None),
                                                 ("u", "x", 0.12, day(4), day(5)), ("u", "y", 0.05, day(1), None)]


def test_clean_audit_counts_each_change(spark, sf0001):
    raw = heart.typed_records(spark, sf0001)
    got = {(r["site"], r["column_name"]): r for r in heart.clean_audit(raw).collect()}
    before = raw.where(F.col("line_no") <= heart.LAST_GOOD_LINE).toPandas().set_index(heart.KEYS).sort_index()
    after = heart.clean(raw).toPandas().set_index(heart.KEYS).sort_index()
    columns = [c for c in after.columns if c != "smoke"]
    assert set(got) == {(site, c) for site in before.index.levels[0] for c in columns}
    for site in before.index.levels[0]:
        for c in columns:
            old, new, r = before.loc[site, c], after.loc[site, c], got[site, c]
            changed = (old.notna() & (old != new)).sum()
            assert (r["total"], r["filled"], r["clipped"]) == (len(old), (old.isna() & new.notna()).sum(), changed), (site, c)


def test_a_column_without_values_is_not_filled(spark, sf0001):
    rows = heart.typed_records(spark, sf0001).withColumn("slope", F.lit(None).cast("int"))
    assert heart.clean_audit(rows).where("column_name = 'slope' and filled <> 0").isEmpty()
