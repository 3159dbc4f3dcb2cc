"""Schemas for all input tables.

Only key constraints are guaranteed. ``id`` is unique and non-null in the service tables. The log and
the shop exports may contain exact duplicates, which are identified by the columns in ``DEDUP_KEYS``.
All other columns are nullable, and foreign keys may reference deleted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()

# Amounts are in whole Korean won (KRW), including VAT.
MONEY = LongType()


class SchemaMismatchError(ValueError):
    """Raised when a declared input column is missing or has the wrong type."""


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "centers_center": struct_of(
        id=LONG,
        created=TIME,
        modified=TIME,
        name=TEXT,
        kind=TEXT,
        type_id=LONG,
        num_registration=TEXT,
        unique_key=TEXT,
        portal_center_id=LONG,
        phone=TEXT,
        language=TEXT,
        homepage_domain=TEXT,
        main_admin_user_id=LONG,
        hash=TEXT,
        status=TEXT,
        app_type=TEXT,
        type_name=TEXT,
        portal_code=TEXT,
        addresses=ArrayType(struct_of(alpha2=TEXT, state=TEXT, city=TEXT)),
    ),
    "users_user": struct_of(
        id=LONG,
        username=TEXT,
        type=TEXT,
        phone=TEXT,
        date_joined=TIME,
        last_login=TIME,
        subscription_updated_at=TIME,
        alpha2=TEXT,
        subscription=FLAG,
        third_party_consent=FLAG,
    ),
    "centers_admin": struct_of(id=LONG, user_id=LONG, center_id=LONG),
    "employments_employment": struct_of(
        id=LONG,
        teacher_id=LONG,
        center_id=LONG,
        class_in_charge_id=LONG,
        user_id=LONG,
        date_approved=TIME,
        is_approved=FLAG,
        date_left=TIME,
    ),
    "families_child": struct_of(
        id=LONG, date_birth=DATE, gender=TEXT, parent_id=LONG, user_id=LONG
    ),
    "enrollments_enrollment": struct_of(
        id=LONG,
        child_id=LONG,
        center_id=LONG,
        belong_to_class_id=LONG,
        date_approved=TIME,
        is_approved=FLAG,
        date_left=TIME,
    ),
    "push_device": struct_of(
        id=LONG,
        user_id=LONG,
        app_version=TEXT,
        os=TEXT,
        push_type=TEXT,
        last_login=TIME,
        last_logout=TIME,
    ),
    "activity_log": struct_of(
        event_id=LONG,
        log_date=DATE,
        ts=TIME,
        menu=TEXT,
        action=TEXT,
        center=LONG,
        user_id=LONG,
        post_id=LONG,
        message=TEXT,
    ),
    "order_item": struct_of(
        item_id=LONG,
        order_id=LONG,
        order_date=TIME,
        user_id=LONG,
        product_sku=TEXT,
        product_id=LONG,
        product_name=TEXT,
        vendor_id=LONG,
        price_sale=MONEY,
        product_option=TEXT,
        sum_price_sale=MONEY,
        product_quantity=LONG,
        product_sale_price=MONEY,
        product_discount_price=MONEY,
        product_refund_quantity=LONG,
        product_refund_payment_price=MONEY,
        product_settle_price=MONEY,
        product_status=TEXT,
        shipping_status=TEXT,
        invoice_date=TIME,
        shipping_name=TEXT,
        invoice_number=TEXT,
        pages=LONG,
        username=TEXT,
        ws_id=LONG,
    ),
    "order_table": struct_of(
        order_id=LONG,
        order_number=TEXT,
        order_date=TIME,
        order_status=TEXT,
        user_username=TEXT,
        user_id=LONG,
        order_quantity=LONG,
        order_payment_price=MONEY,
        order_discount_price=MONEY,
        order_shipping_cost=MONEY,
        order_payment_amount=MONEY,
        order_refund_payment_price=MONEY,
        order_settle_amount=MONEY,
        payment_method=TEXT,
        payment_date=TIME,
    ),
    "refund": struct_of(
        refund_id=LONG,
        refund_date=TIME,
        item_id=LONG,
        refund_quantity=LONG,
        refund_shipping_cost=MONEY,
        refund_payment_price=MONEY,
        status=TEXT,
    ),
    "workspace": struct_of(
        workspace_id=LONG,
        username=TEXT,
        user_pk=LONG,
        child_info=TEXT,
        shelf_period=TEXT,
        created_at=TIME,
        modified_at=TIME,
        in_cart=TEXT,
        notes_from_home=LONG,
        notes_from_center=LONG,
        short_notes=LONG,
        notes_without_photo=LONG,
        note_comments=LONG,
        albums=LONG,
        off_ratio_photos=LONG,
        device_model=TEXT,
        device_version=TEXT,
        device_os=TEXT,
        device_id=TEXT,
        status=TEXT,
        filter1_1=TEXT,
        filter1_2=TEXT,
        filter2=TEXT,
        filter3=TEXT,
        filter4=TEXT,
        filter5=TEXT,
        filter6=TEXT,
        task_progress=TEXT,
    ),
}

DEDUP_KEYS = {
    "activity_log": ("event_id",),
    "order_item": ("item_id",),
    "order_table": ("order_id",),
    "refund": ("refund_id",),
    "workspace": ("workspace_id", "modified_at"),
}

# Content count columns for a book draft.
DRAFT_COUNTS = (
    "notes_from_home",
    "notes_from_center",
    "short_notes",
    "notes_without_photo",
    "note_comments",
    "albums",
    "off_ratio_photos",
)

# Exclusion flags for a book draft, in order: notes, albums, notes from home, notes without an attachment,
# short notes, comments and off-ratio photos.
DRAFT_FILTERS = (
    "filter1_1",
    "filter1_2",
    "filter2",
    "filter3",
    "filter4",
    "filter5",
    "filter6",
)


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns of ``table`` in schema order, or raise ``SchemaMismatchError`` listing all mismatches.

    Passing the schema to the Parquet reader is not enough: it fills missing columns with
    nulls, so the reports would publish plausible but incorrect counts.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    expected_columns = SCHEMAS[table].names
    return (
        df if list(actual_types) == expected_columns else df.select(*expected_columns)
    )
