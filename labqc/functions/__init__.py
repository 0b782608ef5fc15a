"""Column expressions. All use Spark built-in functions, so they run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
