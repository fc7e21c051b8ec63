"""SQL expressions for cleaning and parsing numeric values."""


def finite_or(value: str, fallback: str) -> str:
    """Replace null, NaN and infinite values with `fallback`. Spark orders NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, {fallback})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return finite_or(value, "NULL")


def parse_plain_decimal(text: str) -> str:
    """Parse a decimal such as `-7.50`. Exponents, commas, whitespace and words yield null."""
    return rf"IF({text} RLIKE r'\A-?\d+(\.\d+)?\z', try_cast({text} AS DOUBLE), NULL)"


def parse_binary_label(text: str) -> str:
    """Parse a plain decimal equal to 1 or 0, such as `1.0`. Anything else yields null."""
    return (
        rf"CASE WHEN {text} RLIKE r'\A0*1(\.0+)?\z' THEN 1"
        rf" WHEN {text} RLIKE r'\A-?0+(\.0+)?\z' THEN 0 END"
    )
