"""Jobs that build and read the cleaned table and the star schema.

Downstream jobs read the silver, fact and calendar tables of a ``Lakehouse``
(built once per source version and then reused), as a reporting job would
read the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import forecast, reports
from strata.operators.cleanse import latest_per_key
from strata.operators.layout import compact, zorder
from strata.operators.star import daily_fact, date_bounds, date_dimension
from strata.plans.lakehouse import Lakehouse, clean_transactions, write_fact
from strata.plans.sql import CALENDAR_SQL, DIM_SQL, FACT_SQL, SILVER_SQL
from strata.session import fresh_folder
from strata.sources.tables import ParquetTable

# --- silver -------------------------------------------------------------------

SILVER_CLEAN_SQL = SILVER_SQL


def silver_clean(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the published silver table from all of bronze (the raw feed).
    The overwrite commits a new version, so readers of the table switch to it
    in one step; downstream jobs then read it instead of recomputing it."""
    lake = Lakehouse(spark, source)
    out = lake.table("silver")
    out.overwrite(clean_transactions(lake.raw("txn_raw")))
    return out.read()


LATEST_LOCATION_PER_CUSTOMER_SQL = f"""SELECT Customer_ID, Customer_Location, latest_ts FROM (
    SELECT Customer_ID, Customer_Location, max(Timestamp) OVER (PARTITION BY Customer_ID) AS latest_ts,
           row_number() OVER (PARTITION BY Customer_ID
                              ORDER BY Timestamp DESC NULLS LAST, Transaction_ID DESC) AS rn
    FROM ({SILVER_SQL}) s) x
WHERE rn = 1"""


def latest_location(silver: DataFrame) -> DataFrame:
    """Each customer's location at its newest sale (ties: greatest id; NULL times lose)."""
    return latest_per_key(
        silver, "Customer_ID", ["Timestamp", "Transaction_ID"], ["Customer_Location"], out_order="latest_ts"
    )


def latest_location_per_customer(spark: SparkSession, source: str) -> DataFrame:
    return latest_location(Lakehouse(spark, source).silver())


CUSTOMER_LIFETIME_TOTALS_SQL = f"""SELECT Customer_ID, min(Timestamp) AS first_ts, max(Timestamp) AS last_ts,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(Quantity AS BIGINT) * CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST(count(DISTINCT Product_ID) AS BIGINT) AS products
FROM ({SILVER_SQL}) s GROUP BY Customer_ID"""


def customer_lifetime_totals(spark: SparkSession, source: str) -> DataFrame:
    return reports.customer_lifetime_totals(Lakehouse(spark, source).silver())


UNKNOWN_PRODUCT_REPORT_SQL = f"""SELECT s.Product_ID, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(s.Quantity) AS BIGINT) AS quantity, min(s.Timestamp) AS first_ts, max(s.Timestamp) AS last_ts
FROM ({SILVER_SQL}) s
WHERE s.Product_ID IS NULL OR s.Product_ID NOT IN (SELECT Product_ID FROM product_ref)
GROUP BY s.Product_ID"""


def unknown_product_report(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.unknown_product_report(lake.silver(), lake.raw("product_ref"))


def product_price_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return reports.product_price_quantiles(Lakehouse(spark, source).silver())


SALES_ROLLUP_LOCATION_MONTH_SQL = f"""SELECT CAST(GROUPING(Customer_Location) + GROUPING(month) AS INTEGER) AS level,
       Customer_Location, month, CAST(count(*) AS BIGINT) AS sales, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(Quantity AS BIGINT) * CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM (SELECT Customer_Location, CAST(date_trunc('month', Timestamp) AS DATE) AS month, Quantity, Price
      FROM ({SILVER_SQL}) s) x
GROUP BY ROLLUP (Customer_Location, month)"""


def sales_rollup_location_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_rollup_location_month(Lakehouse(spark, source).silver())


SALE_LOCATION_MISMATCH_SQL = f"""SELECT s.Transaction_ID, s.Customer_ID, s.Timestamp, s.Customer_Location AS sale_location,
       d.Customer_Location AS dim_location
FROM ({SILVER_SQL}) s JOIN ({DIM_SQL}) d
  ON s.Customer_ID = d.Customer_ID AND d.valid_from <= s.Timestamp AND s.Timestamp < d.valid_to
WHERE s.Customer_Location IS NOT NULL AND d.Customer_Location IS NOT NULL
  AND lower(regexp_replace(s.Customer_Location, '^\\s+|\\s+$', '', 'g'))
      <> lower(regexp_replace(d.Customer_Location, '^\\s+|\\s+$', '', 'g'))"""


def sale_location_mismatch(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.sale_location_mismatch(lake.silver(), lake.raw("customer_dim"))


SALES_BY_LOCATION_AS_OF_SQL = f"""SELECT d.Customer_Location, CAST(date_trunc('month', s.Timestamp) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(s.Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(s.Quantity AS BIGINT) * CAST(round(s.Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM ({SILVER_SQL}) s LEFT JOIN ({DIM_SQL}) d
  ON s.Customer_ID = d.Customer_ID AND d.valid_from <= s.Timestamp AND s.Timestamp < d.valid_to
WHERE s.Timestamp IS NOT NULL
GROUP BY ALL"""


def sales_by_location_as_of(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.sales_by_location_as_of(lake.silver(), lake.raw("customer_dim"))


SALES_WITH_CUSTOMER_VERSION_SQL = f"""SELECT s.Transaction_ID, s.Customer_ID, s.Product_ID, s.Timestamp, s.Quantity, s.Price,
       d.Customer_Location AS version_location, d.valid_from AS version_valid_from
FROM ({SILVER_SQL}) s LEFT JOIN ({DIM_SQL}) d
  ON s.Customer_ID = d.Customer_ID AND d.valid_from <= s.Timestamp AND s.Timestamp < d.valid_to
WHERE s.Timestamp IS NOT NULL"""


def sales_with_customer_version(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned sales enriched with the customer's location version valid at the sale."""
    lake = Lakehouse(spark, source)
    return reports.sales_with_customer_version(lake.silver(), lake.raw("customer_dim"))


# --- fact and calendar ----------------------------------------------------------

FACT_SALES_DAILY_SQL = FACT_SQL


def fact_sales_daily(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate silver to the daily fact and overwrite the published fact
    table, partitioned by Sales_Date (NULL date included)."""
    lake = Lakehouse(spark, source)
    out = lake.table("fact_sales")
    write_fact(daily_fact(lake.silver()), out)
    return out.read()


DIM_DATE_CALENDAR_SQL = CALENDAR_SQL


def dim_date_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Calendar over the fact's dated range; overwrites the published calendar."""
    lake = Lakehouse(spark, source)
    out = lake.table("dim_date")
    out.overwrite(date_dimension(lake.fact()).coalesce(1))
    return out.read()


FACT_DATE_BOUNDS_SQL = f"SELECT min(Sales_Date) AS min_date, max(Sales_Date) AS max_date FROM ({FACT_SQL}) f"


def fact_date_bounds(spark: SparkSession, source: str) -> DataFrame:
    return date_bounds(Lakehouse(spark, source).fact())


def _fact_copy(spark: SparkSession, source: str, label: str) -> ParquetTable:
    """The fact table as fact_sales_daily writes it, in a new folder that the
    layout job may rewrite."""
    lake = Lakehouse(spark, source)
    t = ParquetTable(spark, fresh_folder(spark, label))
    write_fact(daily_fact(lake.silver()), t)
    return t


OPTIMIZE_FACT_SALES_SQL = FACT_SQL


def optimize_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Compact each date partition of the published fact table and Z-order it
    on customer and product, in place: the new layout is committed as a new
    version, so readers see the old or the new files, never a mix."""
    lake = Lakehouse(spark, source)
    lake.fact()
    t = lake.table("fact_sales")
    zorder(t, ("Customer_ID", "Product_ID"))
    return t.read()


COMPACT_FACT_SALES_SQL = FACT_SQL


def compact_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Compact each date partition into few files without clustering."""
    t = _fact_copy(spark, source, "fact_sales")
    compact(t)
    return t.read()


OPTIMIZE_SILVER_SQL = SILVER_SQL


def optimize_silver(spark: SparkSession, source: str) -> DataFrame:
    """Compact the published silver table into fewer files Z-ordered on
    customer and product, in place (a new committed version)."""
    lake = Lakehouse(spark, source)
    lake.silver()
    t = lake.table("silver")
    zorder(t, ("Customer_ID", "Product_ID"))
    return t.read()


FACT_DATE_RANGE_SLICE_SQL = f"""SELECT * FROM ({FACT_SQL}) f
WHERE Sales_Date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""


def fact_date_range_slice(spark: SparkSession, source: str, lo: str = "2025-03-01", hi: str = "2025-03-31") -> DataFrame:
    return reports.fact_slice(Lakehouse(spark, source).fact(), lo, hi)


CUSTOMER_PRODUCT_LOOKUP_SQL = f"SELECT * FROM ({FACT_SQL}) f WHERE Customer_ID = 1000 AND Product_ID = 10001"


def customer_product_lookup(spark: SparkSession, source: str, customer: int = 1000, product: int = 10001) -> DataFrame:
    return reports.customer_product_rows(Lakehouse(spark, source).fact(), customer, product)


def daily_active_customers_approx(spark: SparkSession, source: str) -> DataFrame:
    return reports.daily_active_customers_approx(Lakehouse(spark, source).fact())


DAILY_REVENUE_GAP_FILLED_SQL = f"""SELECT c.Date, c.Is_Weekend, CAST(COALESCE(sum(f.Total_Quantity), 0) AS BIGINT) AS quantity,
       COALESCE(CAST(sum(CAST(round(f.Total_Revenue * 100) AS BIGINT)) AS DOUBLE) / 100, 0.0) AS revenue
FROM ({CALENDAR_SQL}) c LEFT JOIN ({FACT_SQL}) f ON f.Sales_Date = c.Date
GROUP BY c.Date, c.Is_Weekend"""


def daily_revenue_gap_filled(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.daily_revenue_gap_filled(lake.fact(), lake.calendar())


WEEKEND_WEEKDAY_REVENUE_SQL = f"""SELECT Is_Weekend, CAST(count(*) AS BIGINT) AS days, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       (CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100) / count(*) AS revenue_per_day
FROM ({DAILY_REVENUE_GAP_FILLED_SQL}) d GROUP BY Is_Weekend"""


def weekend_weekday_revenue(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.weekend_weekday_revenue(lake.fact(), lake.calendar())


MONTHLY_PRODUCT_REVENUE_SQL = f"""SELECT CAST(year(Sales_Date) AS INTEGER) AS year, CAST(month(Sales_Date) AS INTEGER) AS month,
       Product_ID, CAST(sum(Total_Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(round(Total_Revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST(count(DISTINCT Customer_ID) AS BIGINT) AS customers
FROM ({FACT_SQL}) f WHERE Sales_Date IS NOT NULL GROUP BY ALL"""


def monthly_product_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_product_revenue(Lakehouse(spark, source).fact())


TOP_PRODUCTS_PER_MONTH_SQL = f"""SELECT year, month, Product_ID, revenue, CAST(rank AS INTEGER) AS rank FROM (
    SELECT year, month, Product_ID, revenue,
           rank() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS rank
    FROM ({MONTHLY_PRODUCT_REVENUE_SQL}) m WHERE Product_ID IS NOT NULL AND revenue IS NOT NULL
) r WHERE rank <= 10"""


def top_products_per_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_products_per_month(reports.monthly_product_revenue(Lakehouse(spark, source).fact()))


REVENUE_BY_CATEGORY_SQL = f"""SELECT p.category, CAST(sum(f.Total_Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(round(f.Total_Revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST(count(DISTINCT f.Product_ID) AS BIGINT) AS products
FROM ({FACT_SQL}) f LEFT JOIN product_ref p ON f.Product_ID = p.Product_ID
GROUP BY p.category"""


def revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.revenue_by_category(lake.fact(), lake.raw("product_ref"))


REVENUE_BY_CURRENT_LOCATION_SQL = f"""SELECT d.Customer_Location, CAST(sum(f.Total_Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(round(f.Total_Revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST(count(DISTINCT f.Customer_ID) AS BIGINT) AS customers
FROM ({FACT_SQL}) f LEFT JOIN (SELECT * FROM customer_dim WHERE is_current) d ON f.Customer_ID = d.Customer_ID
GROUP BY d.Customer_Location"""


def revenue_by_current_location(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.revenue_by_current_location(lake.fact(), lake.raw("customer_dim"))


FACT_SILVER_RECONCILIATION_SQL = f"""SELECT COALESCE(s.d, f.d) AS Sales_Date, s.q AS silver_quantity, f.q AS fact_quantity,
       s.r AS silver_revenue, f.r AS fact_revenue,
       COALESCE(s.q = f.q, false) AND ((s.r IS NULL AND f.r IS NULL)
           OR COALESCE(abs(s.r - f.r) <= 1e-9 * greatest(abs(s.r), abs(f.r)), false)) AS ok
FROM (SELECT CAST(Timestamp AS DATE) AS d, CAST(sum(Quantity) AS BIGINT) AS q,
             CAST(sum(CAST(Quantity AS BIGINT) * CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS r
      FROM ({SILVER_SQL}) x GROUP BY 1) s
FULL OUTER JOIN (SELECT Sales_Date AS d, CAST(sum(Total_Quantity) AS BIGINT) AS q,
             CAST(sum(CAST(round(Total_Revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS r
      FROM ({FACT_SQL}) y GROUP BY 1) f
  ON s.d IS NOT DISTINCT FROM f.d"""


def fact_silver_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    lake = Lakehouse(spark, source)
    return reports.fact_silver_reconciliation(lake.silver(), lake.fact())


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH items AS MATERIALIZED (
    SELECT DISTINCT Sales_Date, Customer_ID, Product_ID FROM ({FACT_SQL}) f
    WHERE Sales_Date IS NOT NULL AND Customer_ID IS NOT NULL AND Product_ID IS NOT NULL),
single AS (SELECT Product_ID, CAST(count(*) AS BIGINT) AS baskets FROM items GROUP BY 1),
pairs AS (
    SELECT a.Product_ID AS product_a, b.Product_ID AS product_b, CAST(count(*) AS BIGINT) AS baskets_both
    FROM items a JOIN items b ON a.Sales_Date = b.Sales_Date AND a.Customer_ID = b.Customer_ID AND a.Product_ID < b.Product_ID
    GROUP BY 1, 2)
SELECT product_a, product_b, baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
       CAST(baskets_both * (SELECT count(*) FROM (SELECT DISTINCT Sales_Date, Customer_ID FROM items)) AS DOUBLE)
           / (a.baskets * b.baskets) AS lift
FROM pairs JOIN single a ON product_a = a.Product_ID JOIN single b ON product_b = b.Product_ID"""


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of products that customers buy on the same day."""
    return reports.bought_together(Lakehouse(spark, source).fact())


PRODUCT_PERIOD_TO_DATE_SALES_SQL = f"""WITH days AS MATERIALIZED (
    SELECT Sales_Date, Product_ID, COALESCE(sum(CAST(round(Total_Revenue * 100) AS BIGINT)), 0) AS cents
    FROM ({FACT_SQL}) f WHERE Sales_Date IS NOT NULL GROUP BY 1, 2)
SELECT a.Sales_Date, a.Product_ID, CAST(any_value(a.cents) AS DOUBLE) / 100 AS revenue,
       CAST(COALESCE(sum(b.cents) FILTER (b.Sales_Date BETWEEN date_trunc('month', a.Sales_Date) AND a.Sales_Date), 0) AS DOUBLE) / 100 AS month_to_date,
       CAST(COALESCE(sum(b.cents) FILTER (b.Sales_Date BETWEEN date_trunc('year', a.Sales_Date) AND a.Sales_Date), 0) AS DOUBLE) / 100 AS year_to_date,
       CAST(COALESCE(sum(b.cents) FILTER (b.Sales_Date BETWEEN a.Sales_Date - 27 AND a.Sales_Date), 0) AS DOUBLE) / 100 AS trailing_28_days,
       CAST(COALESCE(sum(b.cents) FILTER (date_trunc('month', b.Sales_Date) = date_trunc('month', a.Sales_Date) - INTERVAL 1 MONTH), 0) AS DOUBLE) / 100 AS previous_month
FROM days a JOIN days b ON a.Product_ID IS NOT DISTINCT FROM b.Product_ID GROUP BY 1, 2"""


def product_period_to_date_sales(spark: SparkSession, source: str) -> DataFrame:
    """Month-to-date, year-to-date, trailing and previous-month revenue per product and day."""
    return reports.period_to_date(Lakehouse(spark, source).fact())


def product_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Expected daily quantity of every product for the four weeks after the last sales day."""
    lake = Lakehouse(spark, source)
    return forecast.forecast_demand(lake.fact(), lake.calendar())


# --- learned price imputation ---------------------------------------------------

def price_imputation_learned(spark: SparkSession, source: str) -> DataFrame:
    """Valid-quantity raw rows with missing prices filled by the additive
    log-price model (product list price, product, location, customer, month,
    weekday effects) trained on the priced rows; ``imputed`` marks filled rows."""
    from strata.functions.timestamps import parse_timestamp
    from strata.operators.cleanse import keep_positive
    from strata.operators.price_model import fit, impute_with_model
    from strata.session import checkpoint_root
    from strata.sources.raw import TXN_RAW_SCHEMA

    checkpoint_root(spark)
    lake = Lakehouse(spark, source)
    products = lake.raw("product_ref")
    kept = keep_positive(lake.raw("txn_raw")).withColumn("__ts", parse_timestamp("Timestamp"))
    model = fit(kept.where(F.col("Price").isNotNull()), products)
    out = impute_with_model(kept, products, model)
    return out.select(*[f.name for f in TXN_RAW_SCHEMA.fields], "imputed")
