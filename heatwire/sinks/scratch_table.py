"""A temporary SQL table for testing a database job without touching its real target."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from heatwire.session import is_local_mode
from heatwire.sinks.jdbc import JdbcTable
from heatwire.storage import scratch, get_shared_folder

# Config key for the JDBC URL of a database in which temporary tables may be created.
SCRATCH_DATABASE_URL_KEY = "spark.heatwire.scratchDatabase.url"

# Derby reports a clean shutdown as an exception with this SQL state.
_SHUTDOWN_SQL_STATE = "08006"


@contextmanager
def scratch_table(
    spark: SparkSession, schema: str, keys: Sequence[str] = (), unique: bool = True
) -> Iterator[JdbcTable]:
    """Yield a temporary table that is dropped on exit. It takes upserts if ``keys`` is given, otherwise appends.

    The table is created in the database configured by ``SCRATCH_DATABASE_URL_KEY``, falling back to Spark's
    bundled Derby. Embedded Derby is only visible to its own process, so the setting is required on a cluster.
    """
    url = spark.conf.get(SCRATCH_DATABASE_URL_KEY, None)
    with ExitStack() as stack:
        if not url:
            if not (is_local_mode(spark) and get_shared_folder(spark).is_local):
                raise ValueError(
                    f"set {SCRATCH_DATABASE_URL_KEY} to the JDBC URL of a database that every executor can reach"
                )
            url = stack.enter_context(
                embedded_database(spark, stack.enter_context(scratch(spark)).path)
            )
        table = JdbcTable(spark, url, f"scratch_{uuid.uuid4().hex}", schema)
        yield stack.enter_context(table.temporarily(keys, unique))


@contextmanager
def embedded_database(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a Derby database in a local folder, yield its JDBC URL and shut it down on exit."""
    java = spark._jvm.java
    folder = folder.removeprefix("file:")
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    url = f"jdbc:derby:{folder}/database"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _SHUTDOWN_SQL_STATE:
                raise
