"""Declared schemas of the lodging, wholesale and sales tables, and typed readers.

Every table is stored as one Parquet dataset ``<root>/<name>.parquet``.  Reading
with the declared schema (rather than trusting the file footer) keeps types
stable across sources and lets Catalyst prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ADDRESS = ("struct<country:string,market:string,location:struct<type:string,"
            "coordinates:array<double>,is_location_exact:boolean>>")

#: Declared column types, in stored order.
SCHEMAS: dict[str, str] = {
    # lodging marketplace
    "users": "user_id bigint, name string, email string, password string, created_at timestamp",
    "listings": ("property_id bigint, owner_id bigint, name string, description string, "
                 "location string, price_per_night decimal(10,2), max_guests int, "
                 f"created_at timestamp, amenities array<string>, address {_ADDRESS}, "
                 "review_scores string"),
    "bookings": ("booking_id bigint, property_id bigint, user_id bigint, check_in date, "
                 "check_out date, total_price decimal(10,2), status string, created_at timestamp"),
    "reviews": ("review_id bigint, booking_id bigint, user_id bigint, property_id bigint, "
                "rating int, comment string, created_at timestamp"),
    "payments": ("payment_id bigint, booking_id bigint, user_id bigint, amount decimal(10,2), "
                 "payment_method string, payment_date timestamp, status string"),
    "procedure_calls": ("call_id bigint, called_at timestamp, procedure string, "
                        "property_id bigint, user_id bigint, check_in date, check_out date, "
                        "booking_id bigint, amount decimal(10,2), payment_method string, "
                        "customer_number bigint, credit_limit decimal(10,2)"),
    "user_changes": "change_id bigint, email string, name string, password string, updated_at timestamp",
    # wholesale business
    "offices": ("office_code string, city string, phone string, address_line1 string, "
                "address_line2 string, state string, country string, postal_code string, "
                "territory string"),
    "employees": ("employee_number bigint, last_name string, first_name string, "
                  "extension string, email string, office_code string, reports_to bigint, "
                  "job_title string"),
    "products": ("product_code string, product_name string, product_line string, "
                 "product_scale string, product_vendor string, product_description string, "
                 "quantity_in_stock int, buy_price decimal(10,2), msrp decimal(10,2)"),
    "accounts": ("customer_number bigint, customer_name string, contact_last_name string, "
                 "contact_first_name string, phone string, address_line1 string, "
                 "address_line2 string, city string, state string, postal_code string, "
                 "country string, sales_rep_employee_number bigint, credit_limit decimal(10,2)"),
    "purchase_orders": ("order_number bigint, order_date date, required_date date, "
                        "shipped_date date, status string, comments string, customer_number bigint"),
    "orderdetails": ("order_number bigint, product_code string, quantity_ordered int, "
                     "price_each decimal(10,2), order_line_number int"),
    # sales star schema
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": ("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                 "c_mktsegment string"),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": ("p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
             "p_retailprice double"),
    "orders": ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
               "o_orderdate timestamp_ntz, o_orderpriority string"),
    "lineitem": ("l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                 "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                 "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

#: Key columns of each keyed table (first column, or the composite key).
KEYS: dict[str, tuple[str, ...]] = {
    "users": ("user_id",), "listings": ("property_id",), "bookings": ("booking_id",),
    "reviews": ("review_id",), "payments": ("payment_id",), "procedure_calls": ("call_id",),
    "user_changes": ("change_id",),
    "offices": ("office_code",), "employees": ("employee_number",),
    "products": ("product_code",), "accounts": ("customer_number",),
    "purchase_orders": ("order_number",), "orderdetails": ("order_number", "product_code"),
}

#: Tables whose rows sharing a key value are exact copies of one another, so a
#: de-duplication may shuffle on the key alone.
COPIES_SHARE_KEY = ("bookings", "reviews", "payments", "procedure_calls", "user_changes")

LODGING = ("users", "listings", "bookings", "reviews", "payments", "procedure_calls")
WHOLESALE = ("offices", "employees", "products", "accounts", "purchase_orders", "orderdetails")


def schema(name: str) -> StructType:
    """The declared :class:`StructType` of table ``name``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Keep one copy of exactly repeated rows.

    For tables whose copies share their key (:data:`COPIES_SHARE_KEY`) the shuffle
    is keyed on that column alone; otherwise every column forms the key.
    """
    if name in COPIES_SHARE_KEY and all(k in df.columns for k in KEYS[name]):
        return df.dropDuplicates(list(KEYS[name]))
    return df.distinct()


def column_names(name: str) -> list[str]:
    """Column names of table ``name`` in stored order (no session needed)."""
    names, depth, field = [], 0, ""
    for ch in SCHEMAS[name] + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split(" ", 1)[0])
            field = ""
        else:
            field += ch
    return names
