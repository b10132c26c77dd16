"""Helpers for applying NumPy functions to a DataFrame's text column in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import claimcohorts
from claimcohorts.llm.arrays import counts_to_offsets
from claimcohorts.llm.expressions import expand_struct
from claimcohorts.sources.filesystem import FileSystem
from claimcohorts.sources.scratch import create_scratch_folder

SLICE_BYTES = 2 * 1024**2

type TextFunction = Callable[[list[bytes]], Sequence]

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def map_text_slices(
    docs: DataFrame, func: TextFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` using ``func``, which maps a slice of texts to one array per column.

    Only ``text`` is sent to the Python workers, and no shuffle is needed.
    """
    ship_package(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch, slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return expand_struct(docs, process_batches(col("text").cast("string")))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive (row slice, UTF-8 texts) batches of up to ``max_bytes``.

    Nulls are treated as empty. A text larger than ``max_bytes`` is yielded whole in its own batch.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end), texts[start:end].cast(pa.large_binary()).to_pylist()
        start = end
    # Python workers are reused, and Arrow's pool would retain freed memory that NumPy needs in the next task.
    pa.default_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    with _ship_lock:
        if spark.sparkContext.applicationId not in _shipped_app_ids:
            path = f"{create_scratch_folder(spark, 'code')}/{claimcohorts.__name__}-tasks.zip"
            FileSystem(spark, path).create(path, _build_package_archive())
            spark.sparkContext.addPyFile(path)
            _shipped_app_ids.add(spark.sparkContext.applicationId)


def _build_package_archive() -> bytes:
    package_dir = Path(claimcohorts.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
