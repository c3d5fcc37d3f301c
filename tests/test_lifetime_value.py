"""Customer lifetime value and cohort retention on small typed tables built
here (all names and amounts are made up), checked against plain Python counts."""

import datetime as dt
from decimal import Decimal

from wrenchbay.plans import analytics

D = Decimal
DAY = dt.date

CUSTOMERS = [("C-1", "Ana"), ("C-2", "Bo"), ("C-3", "Cy"), ("C-4", "Di"), ("C-0", "Walk-in")]
BILLS = [
    ("C-1", DAY(2021, 1, 31), D("10.00")),
    ("C-1", DAY(2021, 1, 31), D("10.00")),   # same day twice: both count
    ("C-1", DAY(2022, 1, 30), D("5.00")),    # last day inside twelve months
    ("C-1", DAY(2022, 1, 31), D("7.00")),    # first day outside
    ("C-1", DAY(2023, 6, 1), None),          # no amount: a bill, but adds nothing
    ("C-2", DAY(2020, 2, 29), D("1.00")),    # leap day: window ends 2021-02-28
    ("C-2", DAY(2021, 2, 27), D("2.00")),
    ("C-2", DAY(2021, 2, 28), D("4.00")),    # first day outside
    ("C-3", DAY(2023, 3, 1), None),          # young customer, only a null amount
    ("C-3", None, D("99.00")),               # no payment day: left out
    ("C-3", DAY(2024, 2, 1), D("50.00")),    # after the reporting day: left out
    ("C-9", DAY(2021, 5, 5), D("3.00")),     # no such customer
    (None, DAY(2021, 5, 5), D("3.00")),      # no customer
] + [("C-0", DAY(2021, 1, 1) + dt.timedelta(days=i % 400), D("1.25")) for i in range(2000)]

AS_OF = DAY(2023, 12, 31)


def brute_force(months):
    def shift(d, n):
        y, m = divmod(d.month - 1 + n, 12)
        y, m = d.year + y, m + 1
        last = (DAY(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)).day
        return DAY(y, m, min(d.day, last))

    names = dict(CUSTOMERS)
    out = {}
    for cid in names:
        rows = [(p, b) for c, p, b in BILLS if c == cid and p is not None and p <= AS_OF]
        if not rows:
            continue
        first = min(p for p, _ in rows)
        end = shift(first, months)
        inside = [b for p, b in rows if p < end]

        def total(xs):
            xs = [x for x in xs if x is not None]
            return sum(xs) if xs else None

        out[cid] = (names[cid], first, first.strftime("%Y-%m"), len(inside), total(inside),
                    len(rows), total([b for _, b in rows]), end <= AS_OF + dt.timedelta(days=1))
    return out


def tables(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS, "customer_id string, customer_name string"),
        "bills": spark.createDataFrame(
            BILLS, "customer_id string, payment_date date, total_bill decimal(7,2)"
        ).repartition(3),
    }


def test_lifetime_value_matches_brute_force(spark):
    t = tables(spark)
    for months in (1, 12):
        got = {
            r["customer_id"]: tuple(r)[1:]
            for r in analytics.customer_lifetime_value(t, months=months, as_of=AS_OF).collect()
        }
        assert got == brute_force(months)
    twelve = {r["customer_id"]: r for r in analytics.customer_lifetime_value(t, as_of=AS_OF).collect()}
    assert twelve["C-1"]["window_bills"] == 3 and twelve["C-1"]["window_revenue"] == D("25.00")
    assert twelve["C-2"]["window_bills"] == 2 and twelve["C-2"]["window_revenue"] == D("3.00")
    assert twelve["C-3"]["window_revenue"] is None and not twelve["C-3"]["window_complete"]
    assert twelve["C-0"]["lifetime_bills"] == 2000


def test_cohort_retention_matches_brute_force(spark):
    names = dict(CUSTOMERS)
    months = {}
    for c, p, _ in BILLS:
        if c in names and p is not None and p <= AS_OF:
            months.setdefault(c, set()).add((p.year, p.month))
    counts = {}
    for seen in months.values():
        first = min(seen)
        for y, m in seen:
            key = (f"{first[0]}-{first[1]:02d}", (y - first[0]) * 12 + m - first[1])
            counts[key] = counts.get(key, 0) + 1
    expected = {
        (cohort, since): (n, counts[(cohort, 0)], n / counts[(cohort, 0)])
        for (cohort, since), n in counts.items()
    }
    got = {
        (r["cohort_month"], r["months_since"]): (r["active_customers"], r["cohort_customers"], r["retention"])
        for r in analytics.cohort_retention(tables(spark), as_of=AS_OF).collect()
    }
    assert got == expected
    assert got[("2021-01", 0)] == (2, 2, 1.0)
    assert got[("2021-01", 12)] == (2, 2, 1.0)
