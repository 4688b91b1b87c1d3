"""Specs of the order-service entity tables."""

from __future__ import annotations

import datetime as dt

from tessera.spec import Field, Spec

# Declared constants of a purchase order's status.
ORDER_STATUSES = ("PENDIENTE", "PAGADO", "ENVIADO")

ACCOUNTS = Spec(
    name="accounts",
    key="account_id",
    fields=(
        Field("name", "string", not_blank=True, max_length=100),
        Field("email", "string", not_blank=True, max_length=150, unique=True),
    ),
)

PURCHASE_ORDERS = Spec(
    name="purchase_orders",
    key="order_id",
    fields=(
        Field("account_id", "reference", required=True, index=True, references="accounts"),
        Field("status", "enum", required=True, values=ORDER_STATUSES, default="PENDIENTE"),
        Field("total", "decimal(12,2)", required=True, positive=True),
    ),
)

PRODUCTS = Spec(
    name="products",
    key="product_id",
    fields=(
        Field("sku", "string", not_blank=True, max_length=40, index=True),
        Field("warehouse", "string", not_blank=True, max_length=20),
        Field("name", "string", not_blank=True, max_length=150),
        Field("description", "text"),
        Field("price", "decimal(12,2)", required=True, positive=True),
        Field("cost", "decimal(12,4)", min=0, default=0),
        Field("stock", "int", min=0, default=0),
        Field("weight_kg", "float", positive=True),
        Field("volume_m3", "double", min=0),
        Field("active", "boolean", required=True, default=True),
        Field("listed_on", "date", required=True),
        Field("last_update", "timestamp", default=dt.datetime(2026, 1, 1, 0, 0, 0)),
        Field("category_id", "reference", references="categories"),
    ),
    composite_unique=(("sku", "warehouse"),),
    created=None,
    updated=None,
)

CATEGORIES = Spec(
    name="categories",
    key="category_id",
    fields=(
        Field("name", "string", not_blank=True, max_length=100),
        Field("parent_id", "reference", index=True, references="categories"),
    ),
    created=None,
    updated=None,
)
