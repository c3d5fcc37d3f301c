"""Change-log merges equal a one-by-one replay of the log in plain Python."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from wrenchbay import jobs
from wrenchbay.operators.changes import apply_change_log, merge_changes, service_status_as_of
from wrenchbay.plans.shop import Shop
from wrenchbay.schema import TABLES

DATE = re.compile(r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$")
PRICE = re.compile(r"^-?[0-9]+([.][0-9]{1,2})?$")
TARGET = {"customers": "customer", "mechanics": "mechanic", "services": "service", "bills": "bill",
          "appointments": "appointment", "vehicles": "vehicle", "parts": "part"}


def _trim(v):
    return None if v is None else v.strip(" ")


def _day(v):
    if v is None or not DATE.match(v):
        return False, None
    try:
        return True, dt.date.fromisoformat(v.replace("/", "-"))
    except ValueError:
        return False, None


def _price(v):
    if v is None or not PRICE.match(v) or abs(Decimal(v)) > Decimal("99999.99"):
        return False, None
    return True, Decimal(v)


def _rule(table, column, raw):
    v = _trim(raw)
    if table == "customers" and column == "telephone_number":
        return (v is None or len(v) <= 13), v
    if table == "mechanics" and column == "mechanic_name":
        return (v is not None and len(v) <= 20), v
    if table == "services" and column == "service_status":
        return (v is not None and len(v) <= 15), v
    if table == "services" and column == "finish_date":
        return (True, None) if v is None else _day(v)
    if table == "bills" and column == "total_bill":
        return _price(v)
    if table == "appointments" and column == "appt_date":
        return _day(v)
    if table == "vehicles" and column == "year":
        return (v is None or len(v) <= 5), v
    if table == "parts" and column == "purchase_price":
        return (True, None) if v is None else _price(v)
    return False, None


def _children(shop, table):
    keys = {}
    for child in TABLES.values():
        for ref in child.references:
            if ref.parent == table:
                keys[child.name] = [r[0] for r in shop[child.name].select(ref.column).collect()]
    return keys


def _log(shop, as_of=None):
    rows = {r.change_id: r for r in shop.change_log().collect()}.values()
    naive = None if as_of is None else as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    rows = [r for r in rows if naive is None or r.changed_at <= naive]
    return sorted(rows, key=lambda r: (r.changed_at, r.change_id))


def _replay(shop, table, log, blocked):
    key = TABLES[table].key
    rows = {r[key]: r.asDict() for r in shop[table].collect()}
    for ch in log:
        if ch.target_table != TARGET[table]:
            continue
        k = _trim(ch.row_key).upper()
        if k not in rows:
            continue
        if ch.op == "delete":
            if not blocked(table, k):
                del rows[k]
        elif ch.op == "update":
            ok, value = _rule(table, ch.column_name, ch.new_value)
            if ok:
                rows[k][ch.column_name] = value
    return rows


def _as_rows(df, table):
    key = TABLES[table].key
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark, data_dir):
    return Shop(spark, f"{data_dir}/{request.param}")


@pytest.mark.parametrize("table", list(TARGET))
def test_merge_equals_replay(shop, table):
    refs = {k: set(v) for k, v in _children(shop, table).items()}

    def blocked(_, key):
        return any(key in keys for keys in refs.values())

    expected = _replay(shop, table, _log(shop), blocked)
    assert _as_rows(merge_changes(shop, shop.change_log(), table).table, table) == expected


def test_status_as_of_equals_replay(shop):
    as_of = dt.datetime(2022, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    refs = {k: set(v) for k, v in _children(shop, "services").items()}
    expected = _replay(shop, "services", _log(shop, as_of),
                       lambda _, key: any(key in keys for keys in refs.values()))
    got = {r.service_id: r.asDict() for r in service_status_as_of(shop, shop.change_log(), as_of).collect()}
    assert got == {k: {"service_id": k, "service_status": v["service_status"], "finish_date": v["finish_date"]}
                   for k, v in expected.items()}


def test_whole_log_equals_global_replay(shop):
    """All tables in one time order; a customer delete waits for its referring rows."""
    state = {t: {r[TABLES[t].key]: r.asDict() for r in shop[t].collect()} for t in TARGET}
    static_refs = {t: {k: set(v) for k, v in _children(shop, t).items()} for t in TARGET if t != "customers"}

    def blocked(table, key):
        if table == "customers":
            return any(row.get("customer_id") == key
                       for child in ("appointments", "vehicles", "bills", "mechanics")
                       for row in state[child].values())
        return any(key in keys for keys in static_refs[table].values())

    by_target = {v: k for k, v in TARGET.items()}
    for ch in _log(shop):
        table = by_target.get(ch.target_table)
        if table is None:
            continue
        k = _trim(ch.row_key).upper()
        rows = state[table]
        if k not in rows:
            continue
        if ch.op == "delete":
            if not blocked(table, k):
                del rows[k]
        elif ch.op == "update":
            ok, value = _rule(table, ch.column_name, ch.new_value)
            if ok:
                rows[k][ch.column_name] = value
    merges = apply_change_log(shop, shop.change_log())
    for table in TARGET:
        assert _as_rows(merges[table].table, table) == state[table], table


def test_phone_history_never_sends_all_customer_ids_to_every_task(spark, data_dir, capsys):
    jobs.customer_phone_history(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftSemi" in line]


def test_changes_meet_each_table_once(spark, data_dir, capsys):
    shop = Shop(spark, f"{data_dir}/sf0.001")
    for merge in apply_change_log(shop, shop.change_log()).values():
        merge.removed.explain()
        assert "Join" not in capsys.readouterr().out
