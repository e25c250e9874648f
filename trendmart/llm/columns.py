"""Names for result columns beside the columns of a caller's table."""

from collections.abc import Iterable


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores at its end until no taken column has it; column names ignore case."""
    taken = {column.lower() for column in taken}
    while name.lower() in taken:
        name += "_"
    return name
