"""Pass long texts to Python workers a few megabytes at a time, regardless of the session configuration.

Spark puts thousands of rows in an Arrow batch. With a whole page or file per row, a worker holds all of them and their
output in memory at once. Texts are therefore transferred in small chunks, so the row limit also bounds the byte size.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerflow.schema import STRING

type TextBatches = Iterator[tuple[pa.RecordBatch, list[str]]]

_CHUNK_CHARS = 256
_CHUNKS_PER_BATCH = 4096


def _reassemble_texts(batches: Iterator[pa.RecordBatch], column: str) -> TextBatches:
    """Reassemble texts from their chunks. A text may span batches and is terminated by a null chunk."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_BATCH):
            chunks = batch.slice(start, _CHUNKS_PER_BATCH)
            texts = []
            for chunk in chunks[column].to_pylist():
                if chunk is None:
                    texts.append("".join(buffer))
                    buffer.clear()
                else:
                    buffer.append(chunk)
            if texts:
                yield chunks.drop_columns(column).filter(
                    chunks[column].is_null()
                ), texts


def map_texts(
    df: DataFrame,
    column: str,
    func: Callable[[TextBatches], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` receives small batches of the other columns, each paired with its rows' texts.

    A batch holds about a million characters, excluding its first text. Texts of any length arrive intact, and nulls
    become empty strings. Malformed UTF-8 raises an error.
    """
    text = F.coalesce(F.validate_utf8(column), F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    chunked_df = df.withColumn(
        column, F.explode(F.array_append(chunks, F.lit(None).cast(STRING)))
    )
    return chunked_df.mapInArrow(
        lambda batches: func(_reassemble_texts(batches, column)), schema
    )
