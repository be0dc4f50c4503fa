"""Shared DuckDB fragments for the jobs' result SQL.

Each job's SQL states what it returns, in a second engine over the same
source tables (registered as views under their names); the test suite compares
both. Times are kept as naive UTC timestamps on the DuckDB side.
"""

# Event-time text to naive UTC timestamp: the first of the four layouts that
# matches the whole text. DuckDB's strptime accepts unpadded fields and outer
# spaces, so each layout is guarded by an exact shape pattern.
PARSED_TIMESTAMP_SQL = """COALESCE(
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(Timestamp, '%m/%d/%Y %H:%M') END,
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
         THEN try_strptime(Timestamp, '%Y/%m/%d') END,
    CASE WHEN regexp_full_match(Timestamp, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(Timestamp, '%d-%b-%Y %H:%M:%S') END
)"""

LAYOUT_SQL = """CASE
    WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         AND try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 0
    WHEN regexp_full_match(Timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
         AND try_strptime(Timestamp, '%m/%d/%Y %H:%M') IS NOT NULL THEN 1
    WHEN regexp_full_match(Timestamp, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
         AND try_strptime(Timestamp, '%Y/%m/%d') IS NOT NULL THEN 2
    WHEN regexp_full_match(Timestamp, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         AND try_strptime(Timestamp, '%d-%b-%Y %H:%M:%S') IS NOT NULL THEN 3
END"""

# Raw rows with UTC-naive load time.
RAW_SQL = """SELECT Transaction_ID, Customer_ID, Product_ID, Timestamp, Quantity, Price, Customer_Location,
       ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp
FROM txn_raw"""

# The silver table: parse, keep Quantity > 0, fill NULL prices with the product's
# lower median over kept rows, then one row per id (newest load, then the other
# columns descending with NULLs last).
SILVER_SQL = f"""SELECT Product_ID, Transaction_ID, Customer_ID, Timestamp, Quantity, Price, Customer_Location,
       ingestion_timestamp
FROM (
    SELECT k.Product_ID, k.Transaction_ID, k.Customer_ID, k.Timestamp, k.Quantity,
           COALESCE(k.Price, m.median_price) AS Price, k.Customer_Location, k.ingestion_timestamp,
           row_number() OVER (
               PARTITION BY k.Transaction_ID
               ORDER BY k.ingestion_timestamp DESC NULLS LAST, k.Customer_ID DESC NULLS LAST,
                        k.Product_ID DESC NULLS LAST, k.Timestamp DESC NULLS LAST, k.Quantity DESC NULLS LAST,
                        COALESCE(k.Price, m.median_price) DESC NULLS LAST, k.Customer_Location DESC NULLS LAST
           ) AS rn
    FROM (
        SELECT Transaction_ID, Customer_ID, Product_ID, {PARSED_TIMESTAMP_SQL} AS Timestamp, Quantity, Price,
               Customer_Location, ingestion_timestamp
        FROM ({RAW_SQL}) r
        WHERE Quantity > 0
    ) k
    LEFT JOIN (
        SELECT Product_ID, quantile_disc(Price, 0.5) AS median_price
        FROM txn_raw WHERE Quantity > 0 AND Price IS NOT NULL AND Product_ID IS NOT NULL
        GROUP BY Product_ID
    ) m ON k.Product_ID = m.Product_ID
) s
WHERE rn = 1"""

# The daily fact over silver; revenue summed in whole cents.
FACT_SQL = f"""SELECT CAST(Timestamp AS DATE) AS Sales_Date, Customer_ID, Product_ID,
       CAST(SUM(Quantity) AS BIGINT) AS Total_Quantity,
       CAST(SUM(CAST(Quantity AS BIGINT) * CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS Total_Revenue
FROM ({SILVER_SQL}) silver
GROUP BY ALL"""

# The calendar over the fact's dated range.
CALENDAR_SQL = f"""SELECT CAST(d AS DATE) AS Date,
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey,
       CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month, monthname(d) AS Month_Name,
       CAST(quarter(d) AS INTEGER) AS Quarter, CAST(day(d) AS INTEGER) AS Day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS DayOfWeek, dayname(d) AS Day_Name,
       dayofweek(d) IN (0, 6) AS Is_Weekend
FROM (
    SELECT unnest(generate_series(min(Sales_Date), max(Sales_Date), INTERVAL 1 DAY)) AS d
    FROM ({FACT_SQL}) f
    HAVING min(Sales_Date) IS NOT NULL
) days"""

DIM_SQL = """SELECT Customer_ID, Customer_Location, valid_from AT TIME ZONE 'UTC' AS valid_from,
       valid_to AT TIME ZONE 'UTC' AS valid_to, is_current
FROM customer_dim"""

UPDATES_SQL = """SELECT Customer_ID, Customer_Location, update_ts AT TIME ZONE 'UTC' AS update_ts
FROM customer_updates"""
