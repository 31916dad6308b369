"""A caller's own Python function as a derived column.

The function receives pandas Series (one per input column, in Arrow
batches) and returns a Series, so rows cross to Python in vectorised
batches, never one at a time.  Built-in expressions stay the fast path; use
this only for logic Spark's functions cannot express.  Inputs are passed as
they are: cast text columns first if the function expects numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_column(
    fn: Callable[..., pd.Series], return_type: T.DataType | str, *columns: Column | str
) -> Column:
    """Apply ``fn`` to ``columns`` as a vectorised pandas UDF."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return udf(*[F.col(c) if isinstance(c, str) else c for c in columns])
