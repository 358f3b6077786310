"""Caller-supplied Python rules applied to Arrow batches.

``apply_udf`` wraps an ordinary per-row Python function as an Arrow UDF: rows
travel to Python in Arrow batches and the function is mapped over each batch,
so the per-row cost is a Python call, not a serialisation round trip. Values
keep their types whether or not a batch has NULLs. Use it only for rules that
built-in functions cannot express.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def apply_udf(fn: Callable[..., object], cols: list[str | Column],
              return_type: T.DataType | str) -> Column:
    """Column computing ``fn(*row_values)`` for each row, in Arrow batches.

    ``fn`` receives plain Python values (NULL as ``None``) and must return a
    value of ``return_type`` or ``None``.
    """

    _ship_by_value(fn)

    kind = to_arrow_type(T._parse_datatype_string(return_type)
                         if isinstance(return_type, str) else return_type)

    @F.arrow_udf(return_type)
    def batch(*values: pa.Array) -> pa.Array:
        return pa.array(map(fn, *(v.to_pylist() for v in values)), kind)

    return batch(*[F.col(c) if isinstance(c, str) else c for c in cols])


def _ship_by_value(fn: Callable[..., object]) -> None:
    """Serialise this module and the rule's own package module by value, so
    executors need not have the library installed to run the rule."""
    for name in {__name__, getattr(fn, "__module__", None)}:
        if name and name.split(".")[0] == __name__.split(".")[0] and name in sys.modules:
            cloudpickle.register_pickle_by_value(sys.modules[name])
