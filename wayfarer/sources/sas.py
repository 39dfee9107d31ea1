"""SAS data files (SAS7BDAT or XPORT) decoded into rows on the executors.

Each file is read whole by one task (`binaryFile`), then decoded in chunks of
rows with pandas, so no file passes through the driver and many files decode in
parallel.  SAS stores a missing text value as blanks, so blank text becomes
NULL; missing numbers become NULL.  `binaryFile` caps a file at 2 GiB.
"""

from __future__ import annotations

import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType


# pandas decodes the transport format's zero (all bits clear) as 16 ** -65, the
# smallest IBM magnitude, which no real value takes.
IBM_ZERO = 16.0**-65


def _decoder(schema: StructType, fmt: str, encoding: str, chunk_rows: int):
    names = [f.name for f in schema.fields]
    text = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    fix_zero = fmt == "xport"

    def decode(batches):
        import pandas as pd

        for files in batches:
            for content in files["content"]:
                reader = pd.read_sas(
                    io.BytesIO(content), format=fmt, encoding=encoding, chunksize=chunk_rows
                )
                with reader:
                    for chunk in reader:
                        chunk.columns = [str(c).lower() for c in chunk.columns]
                        out = pd.DataFrame(index=chunk.index)
                        for name in names:
                            col = chunk[name] if name in chunk.columns else pd.Series(None, index=chunk.index)
                            if name in text:
                                col = col.astype(object).where(col.notna(), None)
                                col = col.map(lambda v: None if v is None or str(v).strip() == "" else str(v))
                            elif fix_zero:
                                col = col.mask(col.abs() == IBM_ZERO, 0.0)
                            out[name] = col
                        yield out

    return decode


def read_sas(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "sas7bdat",
    encoding: str = "latin-1",
    chunk_rows: int = 50_000,
) -> DataFrame:
    """Decode every SAS file under `path` into rows of `schema` (names lower-cased)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(_decoder(schema, fmt, encoding, chunk_rows), schema)
