"""Release unused driver memory to the operating system."""

from __future__ import annotations

import ctypes
import logging
import platform

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap`` inside the driver JVM."""
    jvm = spark._jvm
    # The platform MBean server's class is not exported, so call it through its interface.
    interface = jvm.java.lang.Class.forName("javax.management.MBeanServer")
    invoke_method = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def release_memory(spark: SparkSession) -> None:
    """Return memory already freed by Python and the driver JVM to the operating system.

    glibc retains freed pages, so a collected sample would otherwise count against the memory
    limit of every later step. Other platforms and older JVMs are left unchanged.
    """
    if platform.libc_ver()[0] != "glibc":
        return
    ctypes.CDLL(None).malloc_trim(0)
    try:
        _trim_native_heap(spark)
    except Py4JError as error:
        _log.debug("the JVM keeps its freed memory: %s", error)
