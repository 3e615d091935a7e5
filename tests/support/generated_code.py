"""Helpers for measuring the size of a query's whole-stage codegen output."""

from __future__ import annotations

# The JVM interprets methods whose bytecode exceeds this size instead of JIT-compiling them.
JIT_METHOD_BYTES_LIMIT = 8000


def measure_max_method_bytes(df) -> int:
    """Run the query and return the bytecode size of the largest method across its codegen stages."""
    df.collect()
    debug = getattr(
        getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"),
        "MODULE$",
    )
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
