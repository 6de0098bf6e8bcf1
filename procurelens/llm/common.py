"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from procurelens.session import checkpoint_dir, ship_with_tasks

#: ASCII white space: the characters that separate words in every operator that counts words.
WORD = r"[^\x20\x09-\x0D]+"
#: Characters, or bytes, of text that a Python task works on at once.
BLOCK = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage at a table that survives lost executors, and gives the
    planner its true size.  Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes to differ from all columns of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name = "_" + name
    return name


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from; NULL where the id is NULL."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def words_of(text: Column) -> Column:
    """The words of ``text`` in order (maximal runs without ASCII white space); NULL text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, even where ``use`` refers to it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blocks(lengths: Sequence[int], size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """(from, to) of consecutive texts with a length of about ``size`` together; a longer text stands alone."""
    first, held = 0, 0
    for i, length in enumerate(lengths):
        if held and held + length > size:
            yield first, i
            first, held = i, 0
        held += length
    if len(lengths):
        yield first, len(lengths)


def map_texts(docs: DataFrame, compute: Callable[[list[str | None]], dict[str, object]], added: str, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, and the columns ``added`` that ``compute`` makes of the texts.

    ``compute`` gets the whole texts of a few rows and returns a list or array
    for each column.  One row per row; the kept columns pass through untouched.
    """
    ship_with_tasks(__name__)
    ship_with_tasks(compute.__module__)
    made = StructType.fromDDL(added)
    # A text that is kept anyway travels once.
    rows = docs.select(*keep) if text in keep else docs.select(*keep, F.col(text).alias("_text"))
    at = keep.index(text) if text in keep else len(keep)
    schema = StructType([*rows.select(*keep).schema.fields, *made.fields])
    types = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_pylist()
            for a, b in blocks(sizes):
                columns = compute(batch.column(at).slice(a, b - a).to_pylist())
                arrays = [pa.array(columns[f.name], type=f.type) for f in types]
                kept = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *arrays], names=schema.names)

    return rows.mapInArrow(run, schema)


#: Turns every ASCII character that is no letter or digit into a space, and A-Z into lower case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def read_terms(text: str | None) -> list[bytes]:
    """The search terms of ``text``: runs of letters, digits and characters outside ASCII, as UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
