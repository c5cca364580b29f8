"""ARFF (attribute-relation file format) tables.

The header (``@RELATION``, ``@ATTRIBUTE``, ``@DATA``) is small and read to
build a schema; the data lines are parsed by Spark as comma-separated text
with ``?`` as the missing value and single quotes allowed around values.
Only dense data sections are supported.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_NUMERIC_TYPES = {"integer": LongType(), "real": DoubleType(), "numeric": DoubleType()}
_ATTRIBUTE = re.compile(r"^@attribute\s+('[^']*'|\"[^\"]*\"|\S+)\s+(.+?)\s*$", re.IGNORECASE)

# A data value may begin with "@" too, so only the header's own forms are taken out.
_DIRECTIVE = r"(?i)^\s*@(?:relation\s+\S|attribute\s+\S|data\s*$)"


def arff_schema(header_lines: list[str]) -> StructType:
    """Spark schema from the ``@ATTRIBUTE`` lines: INTEGER is bigint, REAL and NUMERIC double,
    nominal and string attributes string."""
    fields = []
    for line in header_lines:
        m = _ATTRIBUTE.match(line.strip())
        if not m:
            continue
        name = m.group(1).strip("'\"")
        kind = m.group(2).strip()
        dtype = _NUMERIC_TYPES.get(kind.lower(), StringType())
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def read_arff(spark: SparkSession, path: str) -> DataFrame:
    """A typed table from an ARFF file (or folder of ARFF part files)."""
    lines = spark.read.text(path)
    directive = F.col("value").rlike(_DIRECTIVE)
    header = [r.value for r in lines.where(directive).collect()]  # one line per column
    schema = arff_schema(header)
    data = lines.where(~(F.trim("value") == "") & ~F.ltrim("value").startswith("%")
                       & ~directive)
    parsed = data.select(F.from_csv(F.col("value"), schema.simpleString(),
                                    {"quote": "'", "nullValue": "?", "mode": "PERMISSIVE",
                                     "ignoreLeadingWhiteSpace": "true",
                                     "ignoreTrailingWhiteSpace": "true"}).alias("r"))
    return parsed.select("r.*")
