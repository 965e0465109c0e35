"""SQL text shared by the reference queries next to each job.

They restate the library's definitions in plain SQL over views named after the tables.
"""

# A valid trip, in SQL.
VALID = "(trip_miles > 0 AND trip_miles < 200 AND base_passenger_fare > 0)"

# Revenue of one trip: the eight charges, NULL as 0, added left to right.
REVENUE = (
    "(COALESCE(base_passenger_fare, 0) + COALESCE(tolls, 0) + COALESCE(bcf, 0) + COALESCE(sales_tax, 0)"
    " + COALESCE(congestion_surcharge, 0) + COALESCE(airport_fee, 0) + COALESCE(cbd_congestion_fee, 0)"
    " + COALESCE(tips, 0))"
)

MONTH = "strftime(pickup_datetime, '%Y-%m')"


def money_sum(expr: str) -> str:
    """Sum of an amount of money."""
    return f"SUM({expr})"


def miles_sum(expr: str) -> str:
    """Sum of a distance."""
    return f"SUM({expr})"


def money_avg(expr: str) -> str:
    return f"({money_sum(expr)}) / CAST(COUNT({expr}) AS DOUBLE)"


def miles_avg(expr: str) -> str:
    return f"({miles_sum(expr)}) / CAST(COUNT({expr}) AS DOUBLE)"


# Valid trips with revenue and calendar keys.
CLEAN_CTE = (
    "clean AS (SELECT *, "
    f"{REVENUE} AS total_revenue, {MONTH} AS pickup_month, "
    "CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour "
    f"FROM trips WHERE {VALID})"
)
