"""Read the shop's CSV exports and normalize their human-readable headers."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.columns import rename
from rollcall.sources.schemas import SCHEMAS, TEXT, struct_of

# Maps normalized column names to source headers for each export, in the export's column order.
HEADERS = {
    "item": {
        "item_id": "Item ID",
        "order_id": "Order ID",
        "order_date": "Order Date",
        "user_id": "User ID",
        "product_sku": "Product SKU",
        "product_id": "Product ID ( PK )",
        "product_name": "Product Name",
        "vendor_id": "Vendor ID",
        "price_sale": "Price Sale",
        "product_option": "Product Option",
        "sum_price_sale": "Sum Price Sale",
        "product_quantity": "Product Quantity",
        "product_sale_price": "Product Sale Price",
        "product_discount_price": "Product Discount Price (coupon)",
        "product_refund_quantity": "Product Refund Quantity",
        "product_refund_payment_price": "Product Refund Payment Price",
        "product_settle_price": "Product Settle Price",
        "product_status": "Product Status",
        "shipping_status": "배송 상태",
        "invoice_date": "Invoice Date",
        "shipping_name": "Shipping Name",
        "invoice_number": "Invoice Number",
        "pages": "Pages",
        "username": "User ID.1",
        "ws_id": "xxSpace ID",
    },
    "order_table": {
        "order_id": "Order ID",
        "order_number": "Order Number",
        "order_date": "Order Date",
        "order_status": "Order Status",
        "user_username": "User Username",
        "user_id": "User ID",
        "order_quantity": "Order Quantity",
        "order_payment_price": "Order Payment Price",
        "order_discount_price": "Order Discount Price",
        "order_shipping_cost": "Order Shipping Cost",
        "order_payment_amount": "Order Payment Amount",
        "order_refund_payment_price": "Order Refund Payment Price",
        "order_settle_amount": "Order Settle Amount",
        "payment_method": "Payment Method",
        "payment_date": "Payment Date",
    },
    "refund": {
        "refund_id": "Refund ID",
        "refund_date": "Refund Date",
        "item_id": "Item ID",
        "refund_quantity": "Refund Quantity",
        "refund_shipping_cost": "Refund Shipping Cost",
        "refund_payment_price": "Refund Payment Price",
        "status": "Status",
    },
    "workspace_info": {
        "workspace_id": "Workspace ID",
        "username": "User ID",
        "user_pk": "User PK",
        "child_info": "선택한 유아",
        "shelf_period": "책장 기간",
        "created_at": "생성일",
        "modified_at": "수정일",
        "in_cart": "Cart 등록 여부",
        "notes_from_home": "알림장 개수(가정에서)",
        "notes_from_center": "알림장 개수(원에서)",
        "short_notes": "적은 본문 알림장 개수",
        "notes_without_photo": "사진 없는 알림장 개수",
        "note_comments": "알림장 댓글 개수",
        "albums": "앨범 개수",
        "off_ratio_photos": "비율차 사진 개수",
        "device_model": "Device - Model",
        "device_version": "Device - Version",
        "device_os": "Device - OS",
        "device_id": "Device - Device ID",
    },
    "workspace_step": {
        "workspace_id": "Workspace ID",
        "status": "Status",
        "filter1_1": "[R-071-1] 알림장 제외",
        "filter1_2": "[R-071-1] 앨범 제외",
        "filter2": "[R-071-2] 가정에서 보낸 알림장 제외",
        "filter3": "[R-071-3] 첨부파일 없는 알림장을 제외",
        "filter4": "[R-071-4] 적은 본문 알림장 제외",
        "filter5": "[R-071-5] 댓글 제외",
        "filter6": "[R-071-6]사진 비율 1:2.5 비율 사진 제외?",
        "task_progress": "[R-07x] Task 진행율",
    },
}

# The input table that each export feeds.
EXPORT_TO_TABLE = {
    "item": "order_item",
    "order_table": "order_table",
    "refund": "refund",
    "workspace_info": "workspace",
    "workspace_step": "workspace",
}

# RFC 4180: embedded quotes are escaped by doubling, and fields may span multiple lines.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CORRUPT_RECORD_COLUMN = "unparsed_text"


def export_schema(export: str) -> StructType:
    """Return an export's schema, with the source headers as column names."""
    table_schema = SCHEMAS[EXPORT_TO_TABLE[export]]
    return struct_of(
        **{
            header: table_schema[name].dataType
            for name, header in HEADERS[export].items()
        }
    )


def normalize_column_names(df: DataFrame, export: str) -> DataFrame:
    return rename(df, {header: name for name, header in HEADERS[export].items()})


def read_export(spark: SparkSession, path: str, export: str) -> DataFrame:
    """Read an export's CSV files and normalize the column names. A header mismatch fails the job.

    Records that do not match the schema keep their raw text in ``unparsed_text``, which is null for
    valid records. Multiline CSV is not splittable, so export to many files for parallelism. Each
    file may use either LF or CRLF line endings.
    """
    reader = spark.read.schema(
        export_schema(export).add(CORRUPT_RECORD_COLUMN, TEXT)
    ).options(
        **CSV_OPTIONS,
        enforceSchema="false",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # The default is NUL, which would drop any NUL character that precedes a quote.
        charToEscapeQuoteEscaping='"',
        # By default, quoted empty fields are also read as null. A null marker that never occurs in
        # the data preserves them as empty strings, so only unquoted empty fields become null.
        nullValue=uuid.uuid4().hex,
    )
    # Filtering on the file path prunes files before they are opened.
    in_crlf_file = F.col("_metadata.file_path").isin(_find_crlf_files(spark, path))
    filters_by_separator = {"\r\n": in_crlf_file, "\n": ~in_crlf_file}
    dfs = (
        reader.csv(path, lineSep=separator).filter(condition)
        for separator, condition in filters_by_separator.items()
    )
    return normalize_column_names(reduce(DataFrame.union, dfs), export)


def _find_crlf_files(spark: SparkSession, path: str) -> list[str]:
    """List files whose header ends in CRLF. Spark's own line ending detection rewrites line breaks inside fields."""
    lines = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    numbered_lines = lines.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers = numbered_lines.groupBy("file_path").agg(
        F.min_by(F.col("value").endswith("\r"), "place").alias("crlf")
    )
    return [row.file_path for row in headers.filter("crlf").collect()]
