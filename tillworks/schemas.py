"""The shop's data model: export layouts, database tables and record schemas."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
SMALL_INTEGER = IntegerType()
REAL = DoubleType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
DATETIME = TimestampNTZType()

# Domain constants: the completed order status, the placeholder name ("no data") for customers
# missing from the customers table, and the roster's gender value for "male".
COMPLETE = "COMPLETE"
UNKNOWN_CUSTOMER = "没有数据"
MALE = "男"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINE_SCHEMA = build_schema(file_name=TEXT, value=TEXT)
FOLDER_LINE_SCHEMA = build_schema(folder=TEXT, file_name=TEXT, value=TEXT)
ORDER_RECORD_SCHEMA = build_schema(
    order_id=TEXT, order_date=TEXT, customer_id=TEXT, status=TEXT
)
STUDENT_SCHEMA = build_schema(name=TEXT, gender=TEXT, age=SMALL_INTEGER)
DOCUMENT_SCHEMA = build_schema(doc_id=INTEGER, text=TEXT)


def _build_order_items_schema(quantity: DataType) -> StructType:
    return build_schema(
        order_item_id=INTEGER,
        order_item_order_id=INTEGER,
        order_item_product_id=INTEGER,
        order_item_quantity=quantity,
        order_item_subtotal=AMOUNT,
        order_item_product_price=AMOUNT,
    )


# Export folder -> schema, with fields in the order they appear in each line.
EXPORT_SCHEMAS = {
    "departments": build_schema(department_id=INTEGER, department_name=TEXT),
    "categories": build_schema(
        category_id=INTEGER, category_department_id=INTEGER, category_name=TEXT
    ),
    "products": build_schema(
        product_id=INTEGER,
        product_category_id=INTEGER,
        product_name=TEXT,
        product_description=TEXT,
        product_price=AMOUNT,
        product_image=TEXT,
    ),
    "orders": build_schema(
        order_id=INTEGER,
        order_date=DATETIME,
        order_customer_id=INTEGER,
        order_status=TEXT,
    ),
    "order_items": _build_order_items_schema(quantity=INTEGER),
}
CATALOG_FOLDERS = ("departments", "categories", "products")

# Database table -> schema. The first column is the primary key.
DATABASE_SCHEMAS = {
    **EXPORT_SCHEMAS,
    "order_items": _build_order_items_schema(quantity=SMALL_INTEGER),
    "customers": build_schema(
        customer_id=INTEGER,
        customer_fname=TEXT,
        customer_lname=TEXT,
        customer_email=TEXT,
        customer_street=TEXT,
        customer_city=TEXT,
    ),
}

# Foreign key column -> (child table, parent table). These constraints are not enforced.
FOREIGN_KEYS = {
    "order_item_order_id": ("order_items", "orders"),
    "order_item_product_id": ("order_items", "products"),
    "order_customer_id": ("orders", "customers"),
    "product_category_id": ("products", "categories"),
    "category_department_id": ("categories", "departments"),
}

_SHORT_NAMES = {
    **{
        column: DATABASE_SCHEMAS[parent].names[0]
        for column, (_, parent) in FOREIGN_KEYS.items()
    },
    "order_item_quantity": "quantity",
    "order_item_subtotal": "subtotal",
    "order_item_product_price": "unit_price",
}


def short_name(column: str) -> str:
    """Return a stored column's report alias; foreign keys use the referenced primary key's name."""
    return _SHORT_NAMES.get(column, column)
