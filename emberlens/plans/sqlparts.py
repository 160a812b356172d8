"""SQL fragments for the DuckDB reference queries: exact rounding half away
from zero by integer arithmetic, mirroring :mod:`emberlens.functions.numeric`."""


def round_ratio(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero; num and den exact integers."""
    scale = 10**places
    n = f"(({num})::HUGEINT * {scale})"
    d = f"(({den})::HUGEINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d}))::DOUBLE / {float(scale)} END)"
    )


def round_mean(col: str, scale: int, places: int) -> str:
    """Mean of a DECIMAL column with ``scale`` digits, rounded exactly."""
    return round_ratio(f"sum({col}) * {10**scale}", f"count({col}) * {10**scale}", places)


def exact_mean(col: str, scale: int) -> str:
    """Mean of a DECIMAL column as the DOUBLE nearest the exact value."""
    return f"((sum({col}) * {10**scale})::HUGEINT::DOUBLE / (count({col}) * {float(10**scale)}))"
