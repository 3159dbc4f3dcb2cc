"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\0",
    "🙂 é\u0301 ß İ\u212a",
    "\ufeffmark",
    "tab\tfeed\x0c\r\nend\x1c\x85\xa0x ",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row key_id key_hash spans kept value name count node group lines host repeat ids a.b".split()


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def load_sample_documents(data_dir: Path, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(data_dir / scale / "documents.parquet").to_pylist()


def write_documents(output_dir: Path, texts: Sequence[str | None]) -> str:
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    return str(output_dir)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def span_summary(
    matches: Sequence[tuple[str, int, int]], kinds: Sequence[str]
) -> tuple:
    """Return the match count for each kind and a digest of all matches ordered by start offset."""
    sorted_matches = sorted(
        matches, key=lambda match: (match[1], kinds.index(match[0]))
    )
    counts = [sum(kind == match[0] for match in matches) for kind in kinds]
    return *counts, sha256(
        ",".join(":".join(map(str, match)) for match in sorted_matches)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        operator in physical_plan(df) for operator in ("Python", "Pandas", "InArrow")
    )
