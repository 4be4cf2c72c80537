"""Sales reports over the star schema.

Every report reads the sales mart: fact lines with the attributes of the
dimension rows their surrogate keys point to.  Reports are grouped
aggregations (partial aggregation before the shuffle), windows over
already-aggregated rows (months, years, products), or per-group top-k with a
partial group limit before the shuffle.  Sums of integer amounts are bigint
and null when no value is present; distinct counts ignore nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import fold, month_start
from tessera.operators import dense_key, with_next
from tessera.plans.gold import (CUSTOMER_ATTRIBUTES, FACT_COLUMNS, PRODUCT_ATTRIBUTES,
                                Gold)
from tessera.plans.silver import AS_OF, Silver
from tessera.session import stored


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_date").isNotNull())


def _year(c: str = "order_date") -> Column:
    return F.year(c).cast("int")


def _sales_or_zero() -> Column:
    return F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales")


def _distinct_count(lines: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key``, the number of distinct non-null ``value``s (from distinct
    pairs, reduced before the shuffle)."""
    pairs = lines.where(F.col(value).isNotNull()).select(key, value).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end``."""
    same_month = F.month(end) == F.month(start)
    before_anniversary = ((F.month(end) < F.month(start))
                          | (same_month & (F.dayofmonth(end) < F.dayofmonth(start))))
    return (F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def whole_months(start: Column, end: Column) -> Column:
    """Completed months from ``start`` to ``end``."""
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")


def months_apart(start_month: Column, month: Column) -> Column:
    """Calendar months from one month start to another."""
    return ((F.year(month) - F.year(start_month)) * 12
            + (F.month(month) - F.month(start_month))).cast("int")


class SalesReports:
    """Sales reports over a sales mart: fact lines with the attributes of the
    dimension rows their surrogate keys point to (see ``Gold.sales_mart`` and
    :func:`mart_from_warehouse`), and over the two dimensions.  Reports per customer
    or product aggregate numbers first and join names to the small result."""

    def __init__(self, mart: DataFrame, products: DataFrame, customers: DataFrame):
        self.mart = mart
        self.products = products
        self.customers = customers

    @classmethod
    def from_extracts(cls, spark: SparkSession, source_dir: str) -> SalesReports:
        """Reports over the star schema built from a folder of raw extracts."""
        gold = Gold(spark, source_dir)
        return cls(gold.sales_mart(), gold.dim_products, gold.dim_customers)

    @classmethod
    def from_warehouse(cls, warehouse) -> SalesReports:
        """Reports over a published warehouse's fact and stored dimensions."""
        return cls(mart_from_warehouse(warehouse), warehouse.table("gold", "dim_products"),
                   warehouse.table("gold", "dim_customers"))

    def _named(self, rows: DataFrame, *attributes: str) -> DataFrame:
        """``rows`` (one per product key or customer key) with dimension attributes."""
        key = "product_key" if "product_key" in rows.columns else "customer_key"
        dimension = self.products if key == "product_key" else self.customers
        return rows.join(dimension.select(key, *attributes), key)

    # Trends.

    def sales_by_month(self) -> DataFrame:
        """Monthly sales, distinct customers, quantity and lines."""
        return (_dated(self.mart)
                .groupBy(month_start("order_date").alias("order_month"))
                .agg(F.sum("sales_amount").alias("total_sales"),
                     F.count_distinct("customer_key").alias("total_customers"),
                     F.sum("quantity").alias("total_quantity"),
                     F.count(F.lit(1)).alias("lines")))

    def sales_by_year_category(self) -> DataFrame:
        """Yearly sales and lines per product category (unmatched products form the
        null category)."""
        return (_dated(self.mart)
                .groupBy(_year().alias("order_year"), "category")
                .agg(F.sum("sales_amount").alias("sales"), F.count(F.lit(1)).alias("lines")))

    def cumulative_sales_by_month(self) -> DataFrame:
        """Monthly sales with the running total and running average price.  The
        running window spans the few hundred monthly rows, not the lines."""
        monthly = (_dated(self.mart)
                   .groupBy(month_start("order_date").alias("order_month"))
                   .agg(F.sum("sales_amount").alias("month_sales"),
                        F.sum("price").alias("price_sum"),
                        F.count("price").alias("price_count")))
        upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
        price_count = F.sum("price_count").over(upto)
        return monthly.select(
            "order_month", "month_sales",
            F.sum("month_sales").over(upto).alias("running_sales"),
            F.when(price_count > 0, F.sum("price_sum").over(upto) / price_count)
             .cast("double").alias("running_avg_price"))

    def product_yearly_performance(self) -> DataFrame:
        """Each product's yearly sales against its own average year and its
        previous calendar year."""
        yearly = (_dated(self.mart).where(F.col("product_key").isNotNull())
                  .groupBy(_year().alias("order_year"), "product_key")
                  .agg(_sales_or_zero()))
        product = Window.partitionBy("product_key")
        by_year = product.orderBy("order_year")
        prev_year = F.lag("order_year").over(by_year)
        prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("sales").over(by_year))
        avg_sales = F.avg("sales").over(product)
        out = self._named(yearly.select("order_year", "product_key", "sales",
                                        avg_sales.alias("avg_sales"),
                                        prev_sales.alias("prev_sales")), "product_name")
        diff_avg = F.col("sales") - F.col("avg_sales")
        return out.select(
            "order_year", "product_key", "product_name", "sales",
            F.col("avg_sales").cast("double").alias("avg_sales"),
            diff_avg.cast("double").alias("diff_avg"),
            F.when(diff_avg > 0, "Above").when(diff_avg < 0, "Below").otherwise("Avg")
             .alias("vs_avg"),
            F.col("prev_sales").cast("bigint").alias("prev_sales"),
            (F.col("sales") - F.col("prev_sales")).cast("bigint").alias("diff_prev"))

    def category_share(self) -> DataFrame:
        """Each category's share of all sales."""
        per_category = (self.mart.groupBy("category")
                        .agg(_sales_or_zero()))
        total = F.sum("sales").over(Window.partitionBy())
        return per_category.select(
            "category", "sales",
            F.when(total != 0, F.col("sales") / total).cast("double").alias("share"))

    def product_line_sales(self) -> DataFrame:
        """Yearly sales, quantity and distinct orders per product line."""
        return (_dated(self.mart)
                .groupBy(_year().alias("order_year"), "product_line")
                .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"),
                     F.count_distinct("order_number").alias("orders")))

    # Profiles of customers and products.

    def customer_report(self, as_of=AS_OF) -> DataFrame:
        """Per customer: demographics, orders, spend, products, first and last
        order, lifespan and average order value.

        Lines are first reduced to one row per (customer, order), so the order
        count is a plain count, and products are counted from distinct
        (customer, product) pairs; this avoids expanding every line once per
        distinct count."""
        lines = self.mart.where(F.col("customer_key").isNotNull())
        attributes = ["customer_id", "customer_number", "customer_country", "customer_gender",
                      "customer_birthdate"]
        per_order = lines.groupBy("customer_key", "order_number").agg(
            F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"),
            F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
        per_customer = per_order.groupBy("customer_key").agg(
            F.count("order_number").alias("orders"),
            F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
            F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))
        products = _distinct_count(lines, "customer_key", "product_key", "products")
        joined = self._named(per_customer.join(products, "customer_key", "left"), *attributes)
        return joined.select(
            "customer_key", "customer_id", "customer_number", "customer_country",
            "customer_gender",
            whole_years(F.col("customer_birthdate"), F.lit(as_of).cast("date")).alias("age"),
            "orders", "sales", "quantity",
            F.coalesce("products", F.lit(0)).alias("products"), "first_order", "last_order",
            whole_months(F.col("first_order"), F.col("last_order")).alias("lifespan_months"),
            F.try_divide(F.col("sales").cast("double"), F.col("orders")).alias("avg_order_value"))

    def product_report(self) -> DataFrame:
        """Per product: category, cost, orders, customers, sales, quantity,
        average selling price and active period.

        All figures come from one grouping, so whole lines get their surrogate keys once. In a
        pass for the customers alone, lines of two numbers would be looked up; those of a
        best-selling product pack so well that Spark, which judges by bytes, leaves them all to
        one task."""
        lines = self.mart.where(F.col("product_key").isNotNull())
        attributes = ["product_number", "category", "product_cost"]
        per_product = lines.groupBy("product_key").agg(
            F.count_distinct("order_number").alias("orders"), F.count_distinct("customer_key").alias("customers"),
            F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"),
            F.sum("price").alias("price_sum"), F.count("price").alias("price_count"),
            F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
        joined = self._named(per_product, *attributes)
        avg_price = F.when(F.col("price_count") > 0, F.col("price_sum") / F.col("price_count"))
        return joined.select(
            "product_key", "product_number", "category", "product_cost", "orders", "customers", "sales", "quantity",
            avg_price.cast("double").alias("avg_price"), "first_order", "last_order")

    def sales_by_country(self) -> DataFrame:
        """Customers, sales and lines per customer country."""
        return (self.mart.groupBy("customer_country")
                .agg(F.count_distinct("customer_key").alias("customers"),
                     F.sum("sales_amount").alias("sales"),
                     F.count(F.lit(1)).alias("lines")))

    def sales_by_order_month_and_country(self) -> DataFrame:
        """Sales, customers and lines per order month and customer country; lines
        without a known country form the null country."""
        return (_dated(self.mart)
                .groupBy(month_start("order_date").alias("order_month"), "customer_country")
                .agg(F.sum("sales_amount").alias("sales"),
                     F.count_distinct("customer_key").alias("customers"),
                     F.count(F.lit(1)).alias("lines")))

    def customer_rfm_scores(self, as_of=AS_OF) -> DataFrame:
        """Customers scored 1 (worst) to 5 on days since the last order, number of
        orders and total sales.

        A score counts the fifths of all customers that are strictly worse.  That is so
        exactly if the customer beats the one at the end of each such fifth, so four
        customers per measure decide all scores and no task sorts everyone."""
        lines = _dated(self.mart).where(F.col("customer_key").isNotNull())
        orders = _distinct_count(lines, "customer_key", "order_number", "orders")
        ranked = (lines.groupBy("customer_key")
                  .agg(F.datediff(F.lit(as_of).cast("date"), F.max("order_date"))
                       .alias("recency_days"), _sales_or_zero())
                  .join(orders, "customer_key", "left")
                  .select("customer_key", "recency_days",
                          F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "sales"))
        # Measured so that more is better.
        measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"),
                    "monetary_score": F.col("sales")}
        for score, measure in measures.items():
            ranked = dense_key(ranked, [measure], f"{score}_place")
        customers = ranked.count()
        fifths = [-(-customers * k // 5) for k in range(1, 5)]
        scores = []
        for score, measure in measures.items():
            ends = (ranked.where(F.col(f"{score}_place").isin(fifths))
                    .select(F.col(f"{score}_place").alias("place"), measure.alias("value")))
            value = {r["place"]: r["value"] for r in ends.collect()}
            beaten = [F.when(measure > value[place], 1).otherwise(0) for place in fifths if customers]
            scores.append(sum(beaten, F.lit(1)).cast("int").alias(score))
        return ranked.select("customer_key", "recency_days", "orders", "sales", *scores)

    def sales_by_gender_birth_decade(self) -> DataFrame:
        """Customers and sales by gender and decade of birth."""
        decade = (F.floor(F.year("customer_birthdate") / 10) * 10).cast("int")
        return (self.mart.where(F.col("customer_key").isNotNull())
                .groupBy("customer_gender", decade.alias("birth_decade"))
                .agg(F.count_distinct("customer_key").alias("customers"),
                     F.sum("sales_amount").alias("sales")))

    # Rankings.

    def top_products_by_category(self, top: int = 5) -> DataFrame:
        """The best-selling products of each category.  ``rank <= top`` lets
        Catalyst keep only the top rows per category before the shuffle."""
        per_product = (self.mart.where(F.col("product_key").isNotNull())
                       .groupBy("product_key")
                       .agg(_sales_or_zero()))
        per_product = self._named(per_product, "category", "product_name")
        ranking = Window.partitionBy("category").orderBy(F.col("sales").desc(),
                                                        F.col("product_key").asc())
        ranked = per_product.withColumn("rank", F.row_number().over(ranking))
        return ranked.where(F.col("rank") <= top).select(
            "category", "rank", "product_key", "product_name", "sales")

    def top_customers(self, top: int = 10) -> DataFrame:
        """The customers with the highest total sales (a top-k, taken with a
        per-partition partial sort)."""
        per_customer = (self.mart.where(F.col("customer_key").isNotNull())
                        .groupBy("customer_key")
                        .agg(_sales_or_zero(),
                             F.count_distinct("order_number").alias("orders")))
        order = [F.col("sales").desc(), F.col("customer_key").asc()]
        best = self._named(per_customer.orderBy(*order).limit(top), "customer_number",
                           "customer_firstname", "customer_lastname")
        return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                           "customer_key", "customer_number", "customer_firstname",
                           "customer_lastname", "sales", "orders")

    # Customer behaviour.

    def _customer_months(self) -> DataFrame:
        """Distinct (customer, active month) with the customer's first month."""
        active = (self.mart
                  .where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                  .select("customer_key", month_start("order_date").alias("order_month"))
                  .distinct())
        first = F.min("order_month").over(Window.partitionBy("customer_key"))
        return active.withColumn("cohort_month", first)

    def customer_cohort_retention(self) -> DataFrame:
        """Active customers of each first-order cohort, by months since the cohort."""
        months = self._customer_months()
        activity = (months.groupBy("cohort_month",
                                   months_apart(F.col("cohort_month"), F.col("order_month"))
                                   .alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("customers")))
        size = F.sum(F.when(F.col("months_since") == 0, F.col("customers"))).over(
            Window.partitionBy("cohort_month"))
        return activity.select("cohort_month", "months_since", "customers",
                               size.cast("bigint").alias("cohort_size"))

    def new_vs_returning_customers(self) -> DataFrame:
        """Per month, active customers split into first-time and returning."""
        months = self._customer_months()
        is_new = F.col("order_month") == F.col("cohort_month")
        return (months.groupBy("order_month")
                .agg(F.count(F.lit(1)).alias("active"),
                     F.count_if(is_new).alias("new_customers"))
                .withColumn("returning", F.col("active") - F.col("new_customers")))

    def fulfilment_times(self) -> DataFrame:
        """Shipping and due-date lead times, late and premature shipments per month."""
        ship, due, order = F.col("shipping_date"), F.col("due_date"), F.col("order_date")
        return (_dated(self.mart)
                .groupBy(month_start("order_date").alias("order_month"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.avg(F.datediff(ship, order)).cast("double").alias("avg_ship_days"),
                     F.avg(F.datediff(due, order)).cast("double").alias("avg_due_days"),
                     F.count_if(ship > due).alias("shipped_late"),
                     F.count_if(ship < order).alias("shipped_before_order")))

    def order_size_profile(self) -> DataFrame:
        """Orders by number of lines, with their average value and quantity."""
        orders = (self.mart.groupBy("order_number")
                  .agg(F.count(F.lit(1)).alias("order_lines"),
                       F.sum("sales_amount").alias("value"),
                       F.sum("quantity").alias("units")))
        return (orders.groupBy("order_lines")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.avg("value").cast("double").alias("avg_order_sales"),
                     F.avg("units").cast("double").alias("avg_quantity")))

    def product_pair_affinity(self) -> DataFrame:
        """Orders containing each pair of different products.

        Lines are first reduced to distinct (order, product), so repeated lines
        add nothing; the self-join on the order then forms only the pairs the
        result itself reports, and the pair counts aggregate partially before the
        shuffle.  AQE splits an order with unusually many products across tasks."""
        baskets = (self.mart.where(F.col("product_key").isNotNull())
                   .select("order_number", "product_key").distinct())
        a = baskets.select("order_number", F.col("product_key").alias("product_a"))
        b = baskets.select("order_number", F.col("product_key").alias("product_b"))
        pairs = a.join(b, "order_number").where(F.col("product_a") < F.col("product_b"))
        return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))

    def product_recommendations(self, companions: int = 20, top: int = 5) -> DataFrame:
        """For each customer, the products they never bought that sell most often with those they did.

        A product brings its ``companions`` closest others, by orders that hold both. A candidate scores
        the sum of these orders over all bought products that bring it. Ties go to the smaller key. A product's
        companions travel to its buyers as one list, and candidates are added up where the customer's lists meet."""
        lines = stored(self.mart.select("order_number", "customer_key", "product_key").dropna(), "purchases")
        baskets = lines.select("order_number", "product_key").repartition("order_number").distinct()
        others = baskets.withColumnRenamed("product_key", "companion")
        pairs = (baskets.join(others, "order_number").where(F.col("product_key") < F.col("companion"))
                 .groupBy("product_key", "companion").agg(F.count(F.lit(1)).alias("shared")))
        both_ways = F.array(F.struct("product_key", "companion"),
                            F.struct(F.col("companion").alias("product_key"), F.col("product_key").alias("companion")))
        closest = Window.partitionBy("product_key").orderBy(F.desc("shared"), "companion")
        near = (pairs.select(F.explode(both_ways).alias("pair"), "shared").select("pair.*", "shared")
                .withColumn("place", F.row_number().over(closest)).where(F.col("place") <= companions)
                .groupBy("product_key").agg(F.collect_list("companion").alias("companions"), F.collect_list("shared").alias("shared")))
        bought = lines.select("customer_key", "product_key").distinct()
        # Each list becomes many rows after this shuffle, so its partitions are smaller than usual.
        parts = 4 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        found = F.arrays_zip(F.concat(F.array("product_key"), "companions").alias("product_key"),
                             F.concat(F.array(F.lit(None).cast("bigint")), "shared").alias("shared"))
        scored = (bought.join(near, "product_key").repartition(parts, "customer_key")
                  .select("customer_key", F.explode(found).alias("found")).select("customer_key", "found.*")
                  .groupBy("customer_key", "product_key")
                  .agg(F.sum("shared").alias("score"), F.count_if(F.col("shared").isNull()).alias("owned"))
                  .where(F.col("owned") == 0))
        best = Window.partitionBy("customer_key").orderBy(F.desc("score"), "product_key")
        return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                .select("customer_key", "rank", "product_key", "score"))

    def category_sales_forecast(self, months: int = 12) -> DataFrame:
        """Each category's sales in the months after the last one: a straight trend plus the season.

        Trend and season come from every month of the whole history, 0 where a category sold
        nothing. Lines are added up by month first; the rest works on months."""
        monthly = (_dated(self.mart).groupBy("category", month_start("order_date").alias("month"))
                   .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("sales")))
        every = Window.partitionBy()

        def number(month: str):
            return (F.year(month) * 12 + F.month(month)).cast("int")

        numbered = (monthly.withColumn("first", F.min("month").over(every)).withColumn("last", F.max("month").over(every))
                    .withColumn("size", number("last") - number("first") + 1)
                    .withColumn("x", number("month") - number("first")))
        per_category = numbered.groupBy("category").agg(
            F.first("first").alias("first"), F.first("size").alias("size"), F.sum("sales").alias("y"),
            F.sum(F.col("x") * F.col("sales")).alias("xy"), F.map_from_entries(F.collect_list(F.struct("x", "sales"))).alias("by_month"))
        n, y = F.col("size").cast("double"), F.col("y")
        x, xx = n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
        slope = F.when(F.col("size") > 1, (n * F.col("xy") - x * y) / (n * xx - x * x)).otherwise(0.0)
        fitted = per_category.withColumn("slope", slope).withColumn("start", (y - F.col("slope") * x) / n)
        ahead = fitted.withColumn("at", F.explode(F.sequence(F.col("size"), F.col("size") + months - 1)))
        same_month = F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda i: (F.col("at") - i) % 12 == 0)
        over_trend = F.transform(same_month, lambda i: F.coalesce(F.try_element_at("by_month", i), F.lit(0.0))
                                 - F.col("start") - F.col("slope") * i)
        season = F.when(F.size(over_trend) > 0, F.aggregate(over_trend, F.lit(0.0), lambda a, b: a + b) / F.size(over_trend))
        return ahead.select("category", F.add_months("first", F.col("at")).alias("forecast_month"),
                            (F.col("start") + F.col("slope") * F.col("at") + F.coalesce(season, F.lit(0.0))).alias("forecast"))

    def yearly_sales_growth(self) -> DataFrame:
        """Sales and orders per year with growth over the previous calendar year."""
        yearly = (_dated(self.mart)
                  .groupBy(_year().alias("order_year"))
                  .agg(F.sum("sales_amount").alias("sales"),
                       F.count_distinct("order_number").alias("orders")))
        by_year = Window.orderBy("order_year")
        prev = F.when(F.lag("order_year").over(by_year) == F.col("order_year") - 1,
                      F.lag("sales").over(by_year))
        out = yearly.withColumn("prev_sales", prev.cast("bigint"))
        growth = F.when(F.col("prev_sales") != 0,
                        (F.col("sales") - F.col("prev_sales")) / F.col("prev_sales"))
        return out.select("order_year", "sales", "orders", "prev_sales",
                          growth.cast("double").alias("growth"))


# Jobs over a folder of raw extracts.


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).sales_by_month()


def sales_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).sales_by_year_category()


def cumulative_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).cumulative_sales_by_month()


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).product_yearly_performance()


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).category_share()


def product_line_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).product_line_sales()


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).customer_report()


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).product_report()


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).sales_by_country()


def sales_by_order_month_and_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).sales_by_order_month_and_country()


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).customer_rfm_scores()


def sales_by_gender_birth_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).sales_by_gender_birth_decade()


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).top_products_by_category()


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).top_customers()


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).customer_cohort_retention()


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).new_vs_returning_customers()


def fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).fulfilment_times()


def order_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).order_size_profile()


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).product_pair_affinity()


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).product_recommendations()


def yearly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).yearly_sales_growth()


def category_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesReports.from_extracts(spark, source_dir).category_sales_forecast()


def mart_from_warehouse(warehouse) -> DataFrame:
    """The published fact joined to the stored dimensions on surrogate keys."""
    fact = warehouse.table("gold", "fact_sales")
    products = warehouse.table("gold", "dim_products").select("product_key", *PRODUCT_ATTRIBUTES)
    customers = warehouse.table("gold", "dim_customers").select("customer_key",
                                                                *CUSTOMER_ATTRIBUTES)
    return (fact.join(products, "product_key", "left")
                .join(customers, "customer_key", "left")
                .select(*FACT_COLUMNS, *PRODUCT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES))


# Product history.

def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product number: versions, first and last start, and how the cost
    moved from the first to the latest version."""
    start, pid, cost = F.col("prd_start_dt"), F.col("prd_id"), F.col("prd_cost")
    version = F.when(start.isNotNull(), F.struct(start.alias("s"), pid.alias("i"),
                                                 cost.alias("c")))
    per_product = (Silver(spark, source_dir).products.groupBy("prd_key")
                   .agg(F.count(F.lit(1)).alias("versions"),
                        F.min(start).alias("first_start"), F.max(start).alias("last_start"),
                        F.min(version).alias("first"), F.max(version).alias("last")))
    return per_product.select(
        "prd_key", "versions", "first_start", "last_start",
        F.col("first.c").alias("first_cost"), F.col("last.c").alias("last_cost"),
        (F.col("last.c") - F.col("first.c")).alias("cost_change"))


def product_version_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the validity periods of consecutive versions of a product join
    (``seamless``), leave a ``gap`` or ``overlap``; one row per version with a next one."""
    versions = (Silver(spark, source_dir).products
                .where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
                .select(fold("prd_key").alias("product_number"), "prd_id",
                        F.col("prd_start_dt").alias("version_start"),
                        F.col("prd_end_dt").alias("version_end")))
    order = ["version_start", F.col("version_end").isNull(), "version_end", "prd_id"]
    pairs = with_next(versions, F.col("product_number"), order, "version_start", "next_start")
    gap = F.datediff("next_start", "version_end") - 1
    return (pairs.where(F.col("next_start").isNotNull())
            .withColumn("gap_days", gap.cast("int"))
            .withColumn("status", F.when(F.col("gap_days") == 0, "seamless")
                        .when(F.col("gap_days") > 0, "gap").otherwise("overlap")))


def yearly_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per order year and product, from clean sales lines and
    clean product versions.

    A line costs what its product's latest version started by the order date costs.
    Lines are first added up per product and day, so a product that most lines name is
    a few thousand rows when its versions are joined."""
    priced = F.col("sls_quantity").isNotNull() & F.col("sls_sales").isNotNull()
    daily = (sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_prd_key").isNotNull())
             .groupBy(fold("sls_prd_key").alias("product_number"), "sls_order_dt")
             .agg(F.count(F.lit(1)).alias("lines"), F.count_if(priced).alias("priced_lines"),
                  F.sum(F.when(priced, F.col("sls_sales"))).alias("priced_sales"),
                  F.sum(F.when(priced, F.col("sls_quantity"))).alias("priced_quantity")))
    # One version per start day: the largest id, then the largest cost.
    starts = (products.where(F.col("prd_start_dt").isNotNull())
              .groupBy(fold("prd_key").alias("version_of"), F.col("prd_start_dt").alias("start"))
              .agg(F.max(F.struct("prd_id", "prd_cost"))["prd_cost"].alias("unit_cost")))
    upcoming = F.lead("start").over(Window.partitionBy("version_of").orderBy("start"))
    versions = starts.withColumn("until", upcoming)
    valid = ((F.col("product_number") == F.col("version_of"))
             & (F.col("start") <= F.col("sls_order_dt"))
             & (F.col("until").isNull() | (F.col("sls_order_dt") < F.col("until"))))
    costed = F.col("version_of").isNotNull()
    yearly = (daily.join(versions, valid, "left")
              .groupBy(_year("sls_order_dt").alias("order_year"), "product_number")
              .agg(F.sum("lines").alias("lines"),
                   F.sum(F.when(costed, F.col("priced_lines")).otherwise(0)).alias("costed_lines"),
                   F.sum(F.when(costed, F.col("priced_sales"))).alias("sales"),
                   F.sum(F.col("priced_quantity") * F.col("unit_cost")).alias("cost")))
    margin = F.col("sales") - F.col("cost")
    return yearly.select("*", margin.alias("margin"),
                         F.when(F.col("sales") != 0, margin / F.col("sales")).cast("double")
                         .alias("margin_share"))


def product_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly margin per product at the cost valid on each order date."""
    silver = Silver(spark, source_dir)
    return yearly_margins(silver.sales, silver.products)
