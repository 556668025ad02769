"""Column name mapping for running operators on tables with non-standard column names."""

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame


def _standardize_columns(arg, columns: Mapping[str, str]):
    if not isinstance(arg, DataFrame):
        return arg
    rename_map = {
        source: standard
        for standard, source in columns.items()
        if source in arg.columns
    }
    without_conflicts = arg.drop(*(set(rename_map.values()) - set(rename_map)))
    return without_conflicts.toDF(
        *[rename_map.get(name, name) for name in without_conflicts.columns]
    )


def takes_column_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Add a ``columns`` keyword argument that maps standard column names to the caller's names.

    The mapping applies to every input DataFrame that has such a column. Results use standard names.
    """

    @wraps(operator)
    def wrapper(*args, columns: Mapping[str, str] | None = None, **kwargs) -> DataFrame:
        if columns:
            args = [_standardize_columns(arg, columns) for arg in args]
            kwargs = {
                name: _standardize_columns(arg, columns) for name, arg in kwargs.items()
            }
        return operator(*args, **kwargs)

    return wrapper
