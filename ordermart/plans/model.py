"""The order model built lazily from one set of raw tables.

`OrderModel` wires the dimension, fact and summary builders together so that every
report reuses the same definitions; each attribute is built on first use.
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans import dimensions as dims
from ordermart.plans import facts, summaries
from ordermart.sources.snapshots import materialised


class OrderModel:
    """Dimensions, facts and summaries over a mapping of raw table name -> DataFrame."""

    def __init__(self, tables, placed: DataFrame | None = None):
        """`placed` are the orders with their persons where these are stored already."""
        self.t = tables
        self.orders_stored = placed is not None
        if placed is not None:
            self.placed = placed

    def raw(self, name: str) -> DataFrame:
        return self.t[name] if isinstance(self.t, dict) else getattr(self.t, name)

    # ------------------------------------------------------------ parameters
    @cached_property
    def bounds(self):
        """(calendar start, calendar end, first purchase date, last purchase date)."""
        return self.raw("shop_orders").agg(
            F.trunc(F.to_date(F.min("order_purchase_timestamp")), "month"),
            F.make_date(F.year(F.max("order_purchase_timestamp")), F.lit(12), F.lit(31)),
            F.min(F.to_date("order_purchase_timestamp")),
            F.max(F.to_date("order_purchase_timestamp"))).first()

    @property
    def calendar_start(self):
        return self.bounds[0]

    @property
    def calendar_end(self):
        return self.bounds[1]

    @property
    def first_date(self):
        return self.bounds[2]

    @property
    def max_date(self):
        return self.bounds[3]

    @property
    def anchor(self):
        """The day after the latest purchase day: 'today' for recency and the default dt.
        Without orders it is the first day of 1970, so that empty tables can be stored too."""
        return self.max_date + datetime.timedelta(days=1) if self.max_date else datetime.date(1970, 1, 1)

    @cached_property
    def placed(self) -> DataFrame:
        """Orders with their persons, which the person dimension and all facts start from."""
        return facts.orders_with_persons(self.raw("shop_orders"), self.raw("customers"))

    def with_stored_orders(self) -> OrderModel:
        """This model with orders joined to their persons once, for builds of several facts."""
        if not self.orders_stored:
            self.placed, self.orders_stored = materialised(self.placed, "orders-with-persons"), True
        return self

    # ------------------------------------------------------------ dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.date_dimension_between(self.raw("shop_orders").sparkSession, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_seller(self) -> DataFrame:
        """Seller history. Its ranking stores the versions once for this model, so every fact
        and report that needs the version in force reads those; a new model sees new changes."""
        history, _ = dims.seller_history(
            self.raw("sellers"), self.raw("seller_changes"), F.lit(self.calendar_start).cast("date"))
        return history

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.latest_addresses(self.placed)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.product_dimension(self.raw("products"), self.raw("category_translation"))

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return dims.geo_dimension(self.raw("geolocation"))

    # ------------------------------------------------------------ facts
    @cached_property
    def fact_order_item(self) -> DataFrame:
        return facts.order_item_fact(self.raw("order_items"), self.placed, self.dim_seller)

    @cached_property
    def fact_payment(self) -> DataFrame:
        return facts.payment_fact(self.raw("order_payments"), self.placed)

    @cached_property
    def fact_review(self) -> DataFrame:
        return facts.review_fact(self.raw("order_reviews"), self.placed)

    @cached_property
    def fact_delivery(self) -> DataFrame:
        return facts.delivery_fact(self.placed, self.raw("order_payments"))

    @cached_property
    def delivery_with_state(self) -> DataFrame:
        return facts.delivery_fact(self.placed, self.raw("order_payments"), keep=("customer_state",))

    # ------------------------------------------------------------ summaries
    @cached_property
    def trade_daily(self) -> DataFrame:
        return summaries.trade_daily(self.fact_order_item)

    @cached_property
    def payment_daily(self) -> DataFrame:
        return summaries.payment_daily(self.fact_payment)

    @cached_property
    def user_summary(self) -> DataFrame:
        return summaries.user_summary(self.fact_delivery, self.fact_order_item, self.anchor)

    @cached_property
    def product_summary(self) -> DataFrame:
        return summaries.product_summary(self.dim_product, self.fact_order_item, self.fact_review)

    def with_stored_facts(self) -> OrderModel:
        """This model with each fact written once, for reports that use them several times."""
        self.with_stored_orders()
        for name in ("fact_order_item", "fact_payment", "fact_review", "fact_delivery"):
            self.__dict__[name] = materialised(getattr(self, name), name.replace("_", "-"))
        return self

    def detail_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_seller": self.dim_seller,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_geolocation": self.dim_geolocation,
            "fact_order_item": self.fact_order_item,
            "fact_payment": self.fact_payment,
            "fact_review": self.fact_review,
            "fact_delivery": self.fact_delivery,
        }
