"""Cancellation matching, cleaning and the ABC/XYZ and recommendation rules on hand-built rows."""

import datetime as dt
import random

from ledgerlens.plans import assortment as A
from ledgerlens.plans import retail as R

LINES = ("invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
         "price double, customer_id bigint, country string")


def _t(day, hour=10):
    return dt.datetime(2024, 7, day, hour)


def _line(invoice, qty, when, code="12345", price=2.0, customer=7, desc="THING"):
    return (invoice, code, desc, qty, when, price, customer, "Albion")


def _matches(spark, rows):
    return R.all_matches(R.normalized_lines(spark.createDataFrame(rows, LINES)))


def test_latest_open_purchase_is_closed_first(spark):
    rows = [_line("1", 1, _t(1)), _line("2", 1, _t(2)), _line("C3", -1, _t(3)), _line("C4", -1, _t(4)),
            _line("C5", -1, _t(5))]
    m = {r["invoice"]: r for r in _matches(spark, rows).collect()}
    assert m["C3"]["purchase_invoice"] == "2" and m["C3"]["ambiguous"] and m["C3"]["open_purchases"] == 2
    assert m["C4"]["purchase_invoice"] == "1" and not m["C4"]["ambiguous"]
    assert not m["C5"]["matched"] and m["C5"]["open_purchases"] == 0


def test_order_and_cutoff_edges(spark):
    rows = [_line("C1", -1, _t(1)), _line("2", 1, _t(2)), _line("C3", -1, _t(2)),
            _line("4", 1, _t(5)), _line("C5", -1, dt.datetime(2025, 6, 1))]
    all_m = _matches(spark, rows)
    m = {r["invoice"]: r for r in all_m.collect()}
    assert not m["C1"]["matched"]
    assert m["C3"]["matched"] and m["C3"]["purchase_invoice"] == "2"  # same time: purchase first
    assert m["C5"]["matched"]
    kept = {r["invoice"] for r in R.cancellation_matches(all_m, dt.date(2025, 6, 1)).collect()}
    assert "C5" not in kept  # exactly at the cutoff is not before it


def _stack_model(rows):
    """Plain stack matching, one key at a time, in the documented order."""
    out = {}
    keyed = {}
    for r in rows:
        inv, code, desc, qty, when, price, cust, country = r
        if cust is None:
            continue
        kind = 0 if inv[0].isdigit() and qty > 0 else (1 if inv.startswith("C") and qty < 0 else None)
        if kind is None:
            continue
        keyed.setdefault((cust, code, abs(qty), price), []).append((when, kind, inv, desc or "", country, r))
    for key, evs in keyed.items():
        stack = []
        for when, kind, inv, *_ in sorted(evs, key=lambda e: e[:5]):
            if kind == 0:
                stack.append(inv)
            else:
                out[inv] = (len(stack), stack.pop() if stack else None)
    return out


def test_matches_equal_a_plain_stack_on_random_rows(spark):
    rng = random.Random(7)
    rows, seen = [], set()
    for i in range(400):
        when = dt.datetime(2024, 7, 1) + dt.timedelta(hours=rng.randint(0, 40))  # many tied times
        qty = rng.choice([1, 2]) * (1 if rng.random() < 0.55 else -1)
        inv = (str(1000 + i) if qty > 0 else f"C{1000 + i}")
        row = _line(inv, qty, when, code=rng.choice(["11111", "22222"]), price=rng.choice([1.0, 2.5]),
                    customer=rng.choice([1, 2, None]))
        if row not in seen:
            seen.add(row)
            rows.append(row)
    model = _stack_model(rows)
    got = {r["invoice"]: (r["open_purchases"], r["purchase_invoice"]) for r in _matches(spark, rows).collect()}
    assert got == model
    assert sum(1 for v in got.values() if v[1]) > 20


def test_one_long_history_is_matched_across_ranges(spark):
    rng, rows = random.Random(11), []
    for i in range(600):  # one customer's made-up history, with stretches of buying and of cancelling
        buys = rng.random() < (0.8 if i // 100 % 2 == 0 else 0.3)
        rows.append(_line(str(1000 + i) if buys else f"C{1000 + i}", 1 if buys else -1, dt.datetime(2024, 7, 1) + dt.timedelta(minutes=i)))
    rows += [_line("C9", -1, _t(1), customer=1), _line("1", 1, _t(2), customer=9), _line("C2", -1, _t(3), customer=9)]
    found = {r["invoice"]: r for r in _matches(spark, rows).collect()}
    assert {i: (r["open_purchases"], r["purchase_invoice"]) for i, r in found.items()} == _stack_model(rows)
    times, stack = {r[0]: r[4] for r in rows}, []
    for invoice, *_ in rows[:600]:
        if invoice.startswith("C"):
            assert found[invoice]["earliest_open_date"] == (times[stack[0]] if stack else None)
            stack = stack[:-1]
        else:
            stack.append(invoice)


def test_clean_sales_rules_and_waterfall_add_up(spark):
    # Made-up lines: one of each kind the cleaning rules remove, plus keepers.
    rows = [_line("100", 2, _t(1)), _line("100", 2, _t(1)),          # exact repeat
            _line("A1", 1, _t(1)), _line("101", -1, _t(1)),           # adjustment, negative quantity
            _line("102", 1, _t(1), price=0.0), _line("103", 1, _t(1), code="SHIP"),
            _line("104", 1, _t(2), code="12345c"),                    # lower-case variant, kept once upper-cased
            _line("105", 3, _t(3)), _line("C106", -3, _t(4))]        # purchase cancelled later
    lines = spark.createDataFrame(rows, LINES)
    m = R.all_matches(R.normalized_lines(lines))
    sales = R.clean_sales(R.normalized_lines(lines), m)
    assert sorted((r["invoice"], r["stock_code"]) for r in sales.collect()) == [("100", "12345"), ("104", "12345C")]
    w = {r["step"]: r for r in R.cleaning_waterfall(lines, m).collect()}
    assert w["input"]["rows_left"] == 9 and w["exact_duplicates"]["rows_removed"] == 1
    assert w["not_sale_invoice"]["rows_removed"] == 2 and w["cancelled"]["rows_removed"] == 1
    assert w["excluded"]["rows_left"] == 2


def _sales(spark, revenues):
    rows = [(f"{i}", f"{10000 + i}", "x", 1, dt.datetime(2024, 7, 1), float(r), 1, "A", float(r),
             dt.date(2024, 7, 1)) for i, r in enumerate(revenues)]
    return spark.createDataFrame(rows, LINES + ", revenue double, month date")


def test_abc_boundaries_use_exact_sums(spark):
    got = [r["abc"] for r in A.abc_classes(_sales(spark, [50, 30, 15, 5])).orderBy("rank").collect()]
    assert got == ["A", "A", "B", "C"]
    got = [r["abc"] for r in A.abc_classes(_sales(spark, [90, 10])).orderBy("rank").collect()]
    assert got == ["B", "C"]


def test_xyz_examples(spark):
    series = {"const": [4] * 12, "alt13": [1, 3] * 6, "alt02": [0, 2] * 6, "one": [5] + [0] * 11}
    grid = spark.createDataFrame([(k, dt.date(2024, 6 + i, 1) if i < 7 else dt.date(2025, i - 6, 1), v)
                                  for k, vals in series.items() for i, v in enumerate(vals)],
                                 "stock_code string, month date, units bigint")
    out = {r["stock_code"]: r for r in A.xyz_classes(grid).collect()}
    assert out["const"]["cv"] == 0 and out["const"]["xyz"] == "X"
    assert abs(out["alt13"]["cv"] - 0.5) < 1e-12 and out["alt13"]["xyz"] == "X"
    assert abs(out["alt02"]["cv"] - 1.0) < 1e-12 and out["alt02"]["xyz"] == "Y"
    assert abs(out["one"]["cv"] - 11 ** 0.5) < 1e-12 and out["one"]["xyz"] == "Z"


def test_constant_series_is_not_seasonal(spark):
    months = [dt.date(2024, 6 + i, 1) if i < 7 else dt.date(2025, i - 6, 1) for i in range(12)]
    grid = spark.createDataFrame([("p", m, 3) for m in months], "stock_code string, month date, units bigint")
    prev = spark.createDataFrame([(f"{i}", "p", "x", 1 + i % 3, dt.datetime(2023, 6 + i % 6, 2), 1.0, 1, "A", 1.0,
                                   dt.date(2023, 6 + i % 6, 1)) for i in range(12)],
                                 LINES + ", revenue double, month date")
    out = A.seasonality_flags(grid, prev, prev, dt.date(2024, 6, 1), dt.date(2023, 6, 1)).collect()[0]
    assert out["corr"] is None and out["seasonal"] is False


def test_basket_confidence_and_lift(spark):
    rows = []
    for o in range(20):
        if o < 5:
            rows.append((f"{o}", "C1"))
        if o < 10:
            rows.append((f"{o}", "A1"))
        if o >= 10:
            rows.append((f"{o}", "B1"))
    sales = spark.createDataFrame(
        [(inv, code, "x", 1, dt.datetime(2024, 7, 1), 1.0, 1, "A", 1.0, dt.date(2024, 7, 1)) for inv, code in rows],
        LINES + ", revenue double, month date")
    abc = spark.createDataFrame([("C1", "C"), ("A1", "A"), ("B1", "B")], "stock_code string, abc string")
    r = A.basket_affinity(sales, abc).collect()[0]
    assert (r["stock_code"], r["partner"], r["joint_orders"]) == ("C1", "A1", 5)
    assert r["confidence"] == 1.0 and abs(r["lift"] - 2.0) < 1e-12


def test_recommendation_priority(spark):
    schema = "is_new boolean, seasonal boolean, is_stopped boolean, abc string, grp string, orders bigint, " \
             "known_customers bigint, anonymous_orders bigint, has_companion boolean"
    df = spark.createDataFrame([
        (True, False, False, "C", "CZ", 2, 1, 0, False),    # new and weak
        (False, True, True, "C", "CZ", 2, 1, 0, False),     # seasonal and stopped
        (False, False, True, "C", "CZ", 2, 1, 0, False),
        (False, False, True, "A", "AX", 99, 50, 0, False),
        (False, False, False, "C", "CZ", 12, 5, 5, True),
        (False, False, False, "C", "CZ", 12, 5, 5, False),
        (False, False, False, "C", "CZ", 12, 6, 5, False),  # too many buyers to be weak
    ], schema)
    got = [r[0] for r in df.select(A.recommendation()).collect()]
    assert got == ["watch", "keep_seasonal", "check_status", "check_stock", "manual_review", "delist", "keep"]
