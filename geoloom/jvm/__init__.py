"""Column expressions backed by JTS, the geometry library bundled with Spark.

The Java files in this package wrap JTS calls as Spark UDFs, so geometries never leave the executor's JVM. They are
compiled on first use by Janino, which Spark also ships, so no JDK, build step or startup option is needed. Janino
does not support lambdas and erases type arguments, hence the casts in the sources.
"""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from functools import lru_cache
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from geoloom.filesystem import FileSystem
from geoloom.session import get_shared_dir

_LOAD_LOCK = threading.Lock()


class Kernel:
    """Wrapper for a Java class in this package. ``state`` is loaded into the instance and shipped to the executors."""

    def __init__(self, class_name: str, state: bytes | None = None):
        self._class_name = class_name
        self._state = state
        self._loaded: tuple[SparkContext, JavaObject] | None = None

    def call(self, name: str, return_type: str, *args: str) -> Column:
        """Call the function ``name`` on the SQL expressions ``args``. The result is null if any argument is null."""
        return Column(
            self.instance().column(name, return_type, [expr(arg)._jc for arg in args])
        )

    def register(
        self, spark: SparkSession, name: str, return_type: str, arity: int
    ) -> None:
        """Register a function as the SQL UDF ``geo_<name>``."""
        self.instance().register(spark._jsparkSession, name, return_type, arity)

    def instance(self) -> JavaObject:
        """Get or create the Java instance for the current Spark application."""
        context = SparkContext.getOrCreate()
        with _LOAD_LOCK:
            if self._loaded is None or self._loaded[0] is not context:
                instance = (
                    _get_class_loader(context)
                    .loadClass(f"geoloom.jvm.{self._class_name}")
                    .newInstance()
                )
                if self._state is not None:
                    instance.load(self._state)
                self._loaded = (context, instance)
            return self._loaded[1]


@lru_cache(maxsize=1)
def _get_class_loader(context: SparkContext) -> JavaObject:
    """Publish the adapter jar to the shared directory if missing, add it to Spark and return the class loader."""
    spark = SparkSession.active()
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    sources = {
        file.name: file.read_text("utf-8")
        for file in files
        if file.name.endswith(".java")
    }
    digest = hashlib.sha256(
        "".join([spark.version, *sources.values()]).encode()
    ).hexdigest()[:16]
    shared_dir = get_shared_dir(spark)
    fs = FileSystem(spark, shared_dir)
    jar_path = fs.qualified(f"{shared_dir}/geoloom-{digest}.jar")
    if not fs.exists(jar_path):
        fs.publish(jar_path, _compile_jar(context, sources))
    spark._jsparkSession.sessionState().resourceLoader().addJar(jar_path)
    return spark._jsparkSession.sharedState().jarClassLoader()


def _compile_jar(context: SparkContext, sources: dict[str, str]) -> bytes:
    """Compile ``sources`` with Janino and return the jar as bytes."""
    jvm = context._jvm
    resource = jvm.org.codehaus.commons.compiler.util.resource
    compilation_units = context._gateway.new_array(resource.Resource, len(sources))
    for index, (name, source) in enumerate(sources.items()):
        compilation_units[index] = resource.StringResource(
            f"geoloom/jvm/{name}", source
        )
    classes = jvm.java.util.TreeMap()
    compiler = jvm.org.codehaus.janino.Compiler()
    compiler.setIClassLoader(
        jvm.org.codehaus.janino.ClassLoaderIClassLoader(
            context._jsc.getClass().getClassLoader()
        )
    )
    compiler.setClassFileCreator(resource.MapResourceCreator(classes))
    compiler.setDebugSource(True)
    compiler.setDebugLines(True)
    compiler.compile(compilation_units)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as jar:
        for name in classes:
            jar.writestr(zipfile.ZipInfo(name), bytes(classes[name]))
    return archive.getvalue()
