"""Plain one-at-a-time versions of the settlement rules, for comparison.

They loop over orders or events in order on pandas frames, exactly as a
cashier would, and are only fit for small test tables.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pandas as pd


def _read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def demand_of(data_dir: str) -> dict[int, dict[int, Decimal]]:
    items = _read(data_dir, "order_items")
    recipes = _read(data_dir, "recipes")
    known = set(_read(data_dir, "ingredients")["ingredient_id"])
    by_dish = defaultdict(list)
    for r in recipes.itertuples():
        if r.ingredient_id in known:
            by_dish[r.dish_id].append((r.ingredient_id, r.amount))
    out: dict[int, dict[int, Decimal]] = defaultdict(dict)
    for it in items.itertuples():
        for ing, amount in by_dish.get(it.dish_id, []):
            if pd.isna(it.quantity) or amount is None or (isinstance(amount, float) and pd.isna(amount)):
                out[it.order_id].setdefault(ing, None)
                continue
            prod = Decimal(int(it.quantity)) * Decimal(amount)
            cur = out[it.order_id].get(ing)
            out[it.order_id][ing] = prod if cur is None else cur + prod
    return {o: {i: v for i, v in d.items() if v is not None} for o, d in out.items()}


def complete_in_order(data_dir: str, order_ids: list[int], as_of_date) -> tuple[dict, dict]:
    ing = _read(data_dir, "ingredients").set_index("ingredient_id")
    stock = {i: (None if r.stock is None or (isinstance(r.stock, float) and pd.isna(r.stock)) else Decimal(r.stock))
             for i, r in ing.iterrows()}
    expires = {i: r.expires_on for i, r in ing.iterrows()}
    dem = demand_of(data_dir)
    outcome = {}
    for oid in sorted(order_ids):
        need = dem.get(oid, {})
        if any(expires[i] <= as_of_date for i in need):
            outcome[oid] = "expired"
            continue
        if any(stock[i] is not None and stock[i] < v for i, v in need.items()):
            outcome[oid] = "short_stock"
            continue
        for i, v in need.items():
            if stock[i] is not None:
                stock[i] -= v
        outcome[oid] = None
    return outcome, stock


def apply_events(data_dir: str) -> tuple[dict, dict, dict]:
    orders = _read(data_dir, "guest_orders").set_index("order_id")
    status = {o: (None if pd.isna(s) else s) for o, s in orders["status"].items()}
    ing = _read(data_dir, "ingredients").set_index("ingredient_id")
    stock = {i: (None if r.stock is None or (isinstance(r.stock, float) and pd.isna(r.stock)) else Decimal(r.stock))
             for i, r in ing.iterrows()}
    expires = {i: r.expires_on for i, r in ing.iterrows()}
    dem = demand_of(data_dir)
    items = _read(data_dir, "order_items")
    recipes = _read(data_dir, "recipes")
    dish_ings = recipes.groupby("dish_id")["ingredient_id"].apply(list).to_dict()
    line_ings = defaultdict(set)
    for it in items.itertuples():
        for i in dish_ings.get(it.dish_id, []):
            if i in expires:
                line_ings[it.order_id].add(i)
    ev = _read(data_dir, "order_events").drop_duplicates("event_id").sort_values(["event_at", "event_id"])
    out = {}
    for e in ev.itertuples():
        if e.order_id not in status:
            out[e.event_id] = ("rejected", "unknown_order", None)
            continue
        if e.new_status not in ("created", "cooking", "ready"):
            out[e.event_id] = ("rejected", "bad_status", status[e.order_id])
            continue
        day = e.event_at.date()
        cur = status[e.order_id]
        if e.new_status == "cooking" and cur == "created":
            if any(expires[i] <= day for i in line_ings[e.order_id]):
                out[e.event_id] = ("rejected", "expired", cur)
                continue
        elif e.new_status == "ready" and cur in ("created", "cooking"):
            need = dem.get(e.order_id, {})
            if any(expires[i] <= day for i in need):
                out[e.event_id] = ("rejected", "expired", cur)
                continue
            if any(stock[i] is not None and stock[i] < v for i, v in need.items()):
                out[e.event_id] = ("rejected", "short_stock", cur)
                continue
            for i, v in need.items():
                if stock[i] is not None:
                    stock[i] -= v
        status[e.order_id] = e.new_status
        out[e.event_id] = ("applied", None, e.new_status)
    return out, stock, status


def serve_requests(data_dir: str) -> tuple[dict, dict]:
    """Serve the terminals' requests one at a time.

    Returns ``(carts, stock)``: for each opened cart its waiter, cook, status,
    total, closing time, reason and number of requests without effect.
    """
    req = _read(data_dir, "service_requests").drop_duplicates("request_id").sort_values(["requested_at", "request_id"])
    titles = dict(_read(data_dir, "positions")[["position_id", "title"]].itertuples(index=False))
    active = [e for e in _read(data_dir, "employees").sort_values("employee_id").itertuples() if e.status == "active"]
    waiters = [e.employee_id for e in active if titles.get(e.position_id) == "waiter"]
    cooks = [e.employee_id for e in active
             if titles.get(e.position_id) in ("cook", "chef", "sous-chef", "cook's assistant")]
    free = {t.table_id for t in _read(data_dir, "dining_tables").itertuples() if t.reserved is False}
    prices = {d.dish_id: Decimal(d.price) for d in _read(data_dir, "dishes").itertuples()}
    ing = {r.ingredient_id: r for r in _read(data_dir, "ingredients").itertuples()}
    stock = {i: None if pd.isna(r.stock) else Decimal(r.stock) for i, r in ing.items()}
    needs = defaultdict(list)
    for r in _read(data_dir, "recipes").itertuples():
        if r.ingredient_id in ing:
            needs[r.dish_id].append((r.ingredient_id, None if pd.isna(r.amount) else Decimal(r.amount)))

    def staff(named, able):
        return (able or [None])[0] if pd.isna(named) else named if named in able else None

    first = req[req.action == "open"].drop_duplicates("cart_id")
    carts = {}
    for o in first.itertuples():
        lines = [(r.dish_id, r.quantity) for r in req[(req.action == "add") & (req.cart_id == o.cart_id)].itertuples()]
        waiter = staff(o.employee_id, waiters)
        reason = ("table_not_free" if o.table_id not in free else "no_waiter" if waiter is None
                  else "empty" if not lines else "unknown_dish" if any(d not in prices for d, _ in lines)
                  else "bad_quantity" if any(pd.isna(q) or q < 1 for _, q in lines) else None)
        carts[o.cart_id] = {"reason": reason, "refused": 0, "lines": lines}
        if reason is None:
            carts[o.cart_id] |= {"waiter": waiter, "cook": None, "status": "created", "closed": None,
                                 "total": sum(prices[d] * int(q) for d, q in lines)}
    for r in req[(req.action != "add") & ~req.request_id.isin(first.request_id)].itertuples():
        cart = carts.get(r.cart_id)
        if cart is None:
            continue
        day, uses = r.requested_at.date(), defaultdict(Decimal)
        wanted = {i for d, _ in cart["lines"] for i, _ in needs[d]}
        for d, q in cart["lines"] if cart["reason"] is None else ():
            for i, amount in needs[d]:
                if amount is not None:
                    uses[i] += int(q) * amount
        cook = staff(r.employee_id, cooks)
        if cart.get("status") == "created" and r.action == "start" and cook is not None and all(
                ing[i].expires_on > day for i in wanted):
            cart |= {"status": "cooking", "cook": cook}
        elif cart.get("status") == "cooking" and r.action == "finish" and all(
                ing[i].expires_on > day and (stock[i] is None or stock[i] >= n) for i, n in uses.items()):
            for i, n in uses.items():
                stock[i] = None if stock[i] is None else stock[i] - n
            cart |= {"status": "ready", "closed": r.requested_at.to_pydatetime()}
        else:
            cart["refused"] += 1
    return {c: tuple(v.get(k) for k in ("waiter", "cook", "status", "total", "closed", "reason", "refused"))
            for c, v in carts.items()}, stock


def apply_menu_feed(data_dir: str, kinds=("price", "insert", "update", "delete")):
    """Replay the menu change feed one change at a time.

    Returns (final prices, final recipe rows, touched dish ids, rejected change ids).
    """
    ing = _read(data_dir, "ingredients")
    prices = {r.ingredient_id: Decimal(r.purchase_price) for r in ing.itertuples()}
    dishes = set(_read(data_dir, "dishes")["dish_id"])
    rec = {r.recipe_id: (r.dish_id, r.ingredient_id, r.amount) for r in _read(data_dir, "recipes").itertuples()}
    ch = _read(data_dir, "menu_changes").drop_duplicates("change_id").sort_values(["changed_at", "change_id"])
    touched, repriced, rejected = set(), set(), set()
    for c in ch.itertuples():
        if c.op not in kinds:
            continue
        if c.op == "price":
            if c.ingredient_id in prices and c.purchase_price is not None and not pd.isna(c.purchase_price) \
                    and c.purchase_price >= 0:
                prices[c.ingredient_id] = Decimal(c.purchase_price)
                repriced.add(c.ingredient_id)
            else:
                rejected.add(c.change_id)
            continue
        exists = c.recipe_id in rec
        ok_vals = (c.dish_id in dishes and c.ingredient_id in prices and c.amount is not None
                   and not pd.isna(c.amount) and c.amount > 0)
        if c.op == "insert" and (exists or not ok_vals):
            rejected.add(c.change_id)
        elif c.op == "update" and (not exists or not ok_vals):
            rejected.add(c.change_id)
        elif c.op == "delete" and not exists:
            rejected.add(c.change_id)
        elif c.op == "delete":
            touched.add(rec.pop(c.recipe_id)[0])
        else:
            if exists:
                touched.add(rec[c.recipe_id][0])
            rec[c.recipe_id] = (int(c.dish_id), int(c.ingredient_id), c.amount)
            touched.add(int(c.dish_id))
    for d, i, _ in rec.values():
        if i in repriced:
            touched.add(d)
    return prices, rec, touched, rejected
