"""Let bindings for reusing a value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    expr,
    get,
    lit,
    transform,
)


def let(value: Column, body: Callable[[Column], Column] | str) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is referenced in a loop.

    A separate column is not enough, because Catalyst may inline it again. ``body`` can also be a
    SQL lambda string.
    """
    if isinstance(body, str):
        return get(call_function("transform", array(value), expr(body)), 0)
    return get(transform(array(value), lambda bound: body(bound)), 0)


def let_typed(
    value: Column, data_type: str, body: Callable[[Column], Column]
) -> Column:
    """Bind ``value`` as in :func:`let`, with an explicit data type.

    The analyzer can then resolve ``body`` without waiting for ``value``, so deeply nested bindings
    stay within its iteration limit.
    """
    initial = lit(None).cast(data_type)
    return aggregate(
        array(lit(0)), initial, lambda _, __: value, lambda bound: body(bound)
    )
