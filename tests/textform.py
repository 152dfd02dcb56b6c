"""An independent statement of the export text form, for checking written lines."""

from __future__ import annotations

import math
from decimal import Decimal


def double_text(x: float) -> str:
    """Shortest round-trip digits; plain for 1e-3 <= |x| < 1e7 with a decimal, else d.dddEn."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    t = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = digits[: exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def field_text(v, sep: str) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return double_text(v)
    if isinstance(v, int):
        return str(v)
    s = str(v).strip(" ")
    if s == "":
        return '""'
    if sep in s or '"' in s or "\n" in s or "\r" in s:
        return '"' + s.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return s


def line_text(values, sep: str) -> str:
    return sep.join(field_text(v, sep) for v in values)
