"""Column expressions that use only built-in Spark functions, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given a Column or column name, as built-in Spark functions accept."""
    return F.col(value) if isinstance(value, str) else value
