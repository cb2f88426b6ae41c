"""Single-machine brute-force versions of the file-order rules, for tests only."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def raw(data_dir: str, table: str) -> pd.DataFrame:
    """The table in file order."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def clean_users(u: pd.DataFrame, max_age: int = 120, need_gender: bool = True) -> pd.DataFrame:
    f = u.drop_duplicates("id", keep="first")
    ok = f["age"].notna() & (f["age"] >= 0) & (f["age"] <= max_age)
    if need_gender:
        ok &= f["gender"].notna()
    return f[ok]


def clean_products(p: pd.DataFrame) -> pd.DataFrame:
    f = p.drop_duplicates("id", keep="first")
    return f[(f["price"] > 0) & f["name"].notna() & f["tags"].notna()]


def clean_products_notebook(p: pd.DataFrame) -> pd.DataFrame:
    f = p.drop_duplicates("id", keep="first")
    return f[(f["price"] > 0) & (f["sales"] >= 0)]


def clean_browses(b: pd.DataFrame) -> pd.DataFrame:
    return b[b["user_id"].notna() & b["product_id"].notna() & (b["duration"] >= 0)]


def clean_purchases(o: pd.DataFrame) -> pd.DataFrame:
    f = o.drop_duplicates("id", keep="first")
    return f[(f["total_amount"] >= 0) & (f["quantity"] > 0) & f["user_id"].notna()
             & f["product_id"].notna()]


def wide(data_dir: str) -> pd.DataFrame:
    u = clean_users(raw(data_dir, "users"))
    p = clean_products(raw(data_dir, "products"))
    b = clean_browses(raw(data_dir, "browses"))
    o = clean_purchases(raw(data_dir, "purchases")).rename(columns={"id": "order_id"})
    o = o.assign(order_hour=o["created_at"].dt.hour, order_weekday=o["created_at"].dt.weekday,
                 order_month=o["created_at"].dt.month)
    stats = b.groupby(["user_id", "product_id"]).agg(
        browse_count=("id", "size"), avg_duration=("duration", "mean")).reset_index()
    w = o.merge(u[["id", "gender", "age", "city", "tags"]].rename(
        columns={"id": "user_id", "tags": "tags_user"}), on="user_id", how="left")
    w = w.merge(p[["id", "name", "category_id", "category_path", "price", "sales", "tags"]].rename(
        columns={"id": "product_id", "tags": "tags_prod"}), on="product_id", how="left")
    return w.merge(stats, on=["user_id", "product_id"], how="left")


def heat(w: pd.DataFrame) -> pd.DataFrame:
    g = w.groupby("product_id").agg(units=("quantity", "sum"), orders=("order_id", "size"),
                                    avg_price=("price", "mean"),
                                    avg_duration=("avg_duration", "mean")).reset_index()
    g["heat"] = (0.3 * g["units"] + 0.4 * g["orders"] + 0.1 * g["avg_duration"].fillna(0)
                 + 0.2 / (g["avg_price"] + 1))
    g = g.sort_values(["heat", "product_id"], ascending=[False, True], na_position="last")
    g["rank"] = np.arange(1, len(g) + 1)
    return g
