"""Declared schemas of every table the jobs read or write.

Nothing is inferred: each read names its columns and types, so a drifted
extract fails loudly instead of silently changing a report. Money is
``decimal(19,4)``; surrogate keys are ``bigint``; date keys are ``int`` yyyymmdd.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "decimal(19,4)": MONEY,
}


def _schema(spec: str) -> T.StructType:
    """``"name type, name type"`` with the simple types above, all columns nullable."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "fact_internet_sales": _schema(
        "SalesOrderNumber string, SalesOrderLineNumber int, ProductKey bigint, CustomerKey bigint, "
        "SalesTerritoryKey bigint, OrderDateKey int, OrderDate timestamp_ntz, ShipDate timestamp_ntz, "
        "OrderQuantity int, UnitPrice decimal(19,4), SalesAmount decimal(19,4), TaxAmt decimal(19,4), "
        "Freight decimal(19,4), CurrencyKey int"),
    "fact_product_inventory": _schema(
        "ProductKey bigint, DateKey int, MovementDate date, UnitCost decimal(19,4), UnitsIn int, "
        "UnitsOut int, UnitsBalance int"),
    "fact_finance": _schema(
        "FinanceKey bigint, DateKey int, OrganizationKey bigint, DepartmentGroupKey bigint, "
        "ScenarioKey bigint, AccountKey bigint, Amount decimal(19,4)"),
    "fact_call_center": _schema(
        "FactCallCenterID bigint, DateKey int, WageType string, Shift string, LevelOneOperators int, "
        "LevelTwoOperators int, TotalOperators int, Calls int, AutomaticResponses int, Orders int, "
        "IssuesRaised int, AverageTimePerIssue int, ServiceGrade double"),
    "fact_survey_response": _schema(
        "SurveyResponseKey bigint, DateKey int, CustomerKey bigint, ProductCategoryKey int, "
        "EnglishProductCategoryName string, ProductSubcategoryKey int, EnglishProductSubcategoryName string"),
    "fact_sales_quota": _schema(
        "SalesQuotaKey bigint, EmployeeKey bigint, DateKey int, CalendarYear int, CalendarQuarter int, "
        "SalesAmountQuota decimal(19,4)"),
    "fact_order_credit": _schema("SalesOrderNumber string, EmployeeKey bigint"),
    "dim_product": _schema(
        "ProductKey bigint, ProductAlternateKey string, EnglishProductName string, Color string, "
        "EnglishProductCategoryName string, StandardCost decimal(19,4), ListPrice decimal(19,4), "
        "DealerPrice decimal(19,4), SafetyStockLevel int, ReorderPoint int, FinishedGoodsFlag boolean, "
        "Status string"),
    "dim_customer": _schema(
        "CustomerKey bigint, CustomerAlternateKey string, FirstName string, LastName string, Gender string, "
        "MaritalStatus string, BirthDate date, DateFirstPurchase date, EmailAddress string, "
        "YearlyIncome decimal(19,4)"),
    "dim_employee": _schema(
        "EmployeeKey bigint, ParentEmployeeKey bigint, EmployeeNationalIDAlternateKey string, "
        "FirstName string, LastName string, Title string, DepartmentName string, Gender string, "
        "BirthDate date, HireDate date, SalesTerritoryKey bigint, VacationHours int, "
        "BaseRate decimal(19,4), CurrentFlag boolean"),
    "dim_sales_territory": _schema(
        "SalesTerritoryKey bigint, SalesTerritoryAlternateKey int, SalesTerritoryRegion string, "
        "SalesTerritoryCountry string, SalesTerritoryGroup string"),
    "dim_organization": _schema(
        "OrganizationKey bigint, ParentOrganizationKey bigint, PercentageOfOwnership string, "
        "OrganizationName string, CurrencyKey int, CurrencyName string"),
}

# One row per HTTP poll of a feed page, as landed by the fetch job.
PAYLOAD_SCHEMA = _schema(
    "payload_id bigint, source_url string, fetched_at timestamp, http_status int, "
    "content_type string, payload string, error string")

# The keyed posts table written by the change-detecting ingest.
POSTS_SCHEMA = _schema(
    "id int, user_id int, title string, body string, ingested_at timestamp, "
    "updated_at timestamp, is_deleted boolean")

# The keyed posts table written by the unconditional (overwriting) ingest.
POSTS_OVERWRITE_SCHEMA = _schema(
    "id int, user_id int, title string, body string, fetched_at timestamp_ntz")

# One row per ingest run. ``payload_id`` names the run's payload, ``batch_id`` the
# micro-batch (or replay job) that wrote it, ``snapshot`` the posts snapshot that
# became current with it.
AUDIT_SCHEMA = _schema(
    "id bigint, run_at timestamp, records_fetched bigint, records_inserted bigint, "
    "records_updated bigint, status string, error_message string, dag_id string, task_id string, "
    "payload_id bigint, batch_id bigint, snapshot string")

AUDIT_COLUMNS = ["id", "run_at", "records_fetched", "records_inserted", "records_updated",
                 "status", "error_message", "dag_id", "task_id"]
