"""Money arithmetic: amounts are summed as cents, so the result does not depend
on how rows are split across tasks or the order in which they are added.

Amounts from 1e26 on, which only broken messages hold, are beyond an exact
decimal. They are added beside the others, as doubles, so no sum leaves them out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

CENTS = "decimal(28,2)"


def parts(amount: Column | str) -> Column:
    """An amount as a struct: ``cents``, exact with two places (half-up
    rounding), or ``huge``, the double that does not fit there."""
    value = F.col(amount) if isinstance(amount, str) else amount
    exact = value.try_cast(CENTS)
    return F.struct(exact.alias("cents"), F.when(exact.isNull(), value.cast("double")).alias("huge"))


def add_up(money: Column | str, over: WindowSpec | None = None) -> Column:
    """The sum of such structs, in a group or over a window, as one again."""
    value = F.col(money) if isinstance(money, str) else money
    total = lambda x: F.sum(x) if over is None else F.sum(x).over(over)
    return F.struct(total(value["cents"]).alias("cents"), total(value["huge"]).alias("huge"))


def as_double(money: Column | str) -> Column:
    """The struct's amount; null if it holds none."""
    value = F.col(money) if isinstance(money, str) else money
    exact, huge = value["cents"].cast("double"), value["huge"]
    return F.coalesce(exact + huge, huge, exact)


def money_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """The exact sum of amounts in cents, returned as double."""
    return as_double(add_up(parts(amount), over))
