"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Working tables belong to the scope in which they are made, also by threads of `run_concurrently`, and
end with it. `passing_scratch` opens a scope of which nothing stays. `tidy` opens one around a job and
hands on only what the job's result reads. What no scope owns is removed when the application ends.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from claimcohorts.session import is_single_process
from claimcohorts.sources.filesystem import TemporaryFolder


class ScratchScope:
    """The temporary folders owned by one unit of work."""

    def __init__(self) -> None:
        self.folders: list[TemporaryFolder] = []

    @contextmanager
    def resumed(self) -> Iterator[None]:
        """Make this scope own the folders created in the block, as needed for lazily computed, cached results."""
        token = _current_scope.set(self)
        try:
            yield
        finally:
            _current_scope.reset(token)


_current_scope: ContextVar[ScratchScope] = ContextVar("scratch_scope")


def current_scope() -> ScratchScope:
    return _current_scope.get(ScratchScope())


@contextmanager
def passing_scratch() -> Iterator[ScratchScope]:
    """Open a scope whose intermediate tables are deleted on exit, even if the block raises."""
    scope = ScratchScope()
    try:
        with scope.resumed():
            yield scope
    finally:
        for folder in scope.folders:
            folder.remove()


def tidy[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job so that intermediate tables its result does not read are deleted when it returns."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        parent_scope = current_scope()
        with passing_scratch() as scope:
            result = job(*args, **kwargs)
            folders, scope.folders = scope.folders, []
        if folders and (input_paths := get_input_paths(result)) is not None:
            folders = [folder for folder in folders if folder.keep_only(input_paths)]
        parent_scope.folders.extend(folders)
        return result

    return wrapper


def create_working_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, owned by the current scope."""
    folder = _create_temp_folder(spark, purpose)
    current_scope().folders.append(folder)
    return folder.path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is retained until application exit."""
    return _create_temp_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read it back for reuse by downstream steps.

    The copy survives executor loss and, unlike a checkpoint, supports column pruning and provides
    accurate size statistics for join planning.
    """
    path = f"{create_working_folder(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@tidy
def materialize_result(job: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize a job's result and delete its intermediate tables."""
    return materialize(job(), purpose)


@tidy
def fold_stored[S](
    advance: Callable[[DataFrame, S], DataFrame],
    steps: Iterable[S],
    rows: DataFrame,
    purpose: str,
) -> DataFrame:
    """Apply ``advance`` once per step, materializing each result and then deleting earlier intermediate tables."""
    folders = current_scope().folders
    for step in steps:
        rows = materialize(advance(rows, step), purpose)
        while len(folders) > 1:
            folders.pop(0).remove()
    return rows


@contextmanager
def briefly_materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a block, which runs in a `passing_scratch` scope."""
    with passing_scratch():
        yield materialize(rows, purpose)


def get_input_paths(rows: DataFrame) -> set[str] | None:
    """Return the paths a DataFrame scans, or None if its plan includes an RDD, whose inputs are unknown."""
    plan = rows._jdf.queryExecution().analyzed()
    paths = set()
    for leaf in (
        leaf
        for root in (plan, *_iter_scala_seq(plan.subqueriesAll()))
        for leaf in _iter_scala_seq(root.collectLeaves())
    ):
        if (node_name := leaf.nodeName()).endswith("RDD"):
            return None
        if (
            node_name == "LogicalRelation"
            and (rel := leaf.relation()).getClass().getSimpleName()
            == "HadoopFsRelation"
        ):
            paths.update(rel.location().rootPaths().mkString("\n").split("\n"))
    return paths


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    return TemporaryFolder(spark, base_dir, f"claimcohorts-{purpose}")
