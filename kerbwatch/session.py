"""Spark session setup and helpers for checkpointing, serialization and concurrent actions."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so wide rows run faster with several small methods.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # A single job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every expression is slow on 100-column tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("kerbwatch").config(
        map=DEFAULT_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_huge_method_limit(spark: SparkSession) -> None:
    """Apply the project's codegen method size limit to an externally created session, unless already set."""
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, DEFAULT_CONF[HUGE_METHOD_LIMIT_KEY])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/kerbwatch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_if_few_splits(source: DataFrame) -> DataFrame:
    """Repartition a file source to the default parallelism if it has fewer than half that many splits."""
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    return (
        source.repartition(parallelism)
        if 2 * source.rdd.getNumPartitions() < parallelism
        else source
    )


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _PickledValue:
    """Cloudpickle wrapper that unpickles to the original value, including any code pickled by value."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value of bounded size that depends on modules registered with :func:`register_pickle_by_value`."""
    return spark.sparkContext.broadcast(_PickledValue(value))
