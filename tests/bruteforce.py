"""Plain-Python versions of the decoding rules, used only as test oracles.

They run row by row on small inputs that the tests build or read, so that
the Spark expressions can be checked against an independent implementation.
"""

from __future__ import annotations

import json
import math
import re

PRICE_RE = re.compile(
    r"(NaN|[+-]?(Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?))")


def clean_price(text):
    if text is None:
        return None
    t = text.replace(",", "")
    t = t.strip("".join(chr(i) for i in range(0x21)))
    if not PRICE_RE.fullmatch(t):
        return None
    if t.lower().startswith(("0x", "+0x", "-0x")):
        s = t.rstrip("dDfF")
        try:
            return float.fromhex(s)
        except OverflowError:
            # Too large for a double: parsed as an infinity, as decimal texts are.
            return -math.inf if s.startswith("-") else math.inf
    return float(t.rstrip("dDfF"))


def _reject_constant(name):
    raise ValueError(name)


def _text(node):
    if node is None:
        return "null"
    if isinstance(node, bool):
        return "true" if node else "false"
    if isinstance(node, str):
        return node
    if isinstance(node, int):
        return str(node)
    if isinstance(node, float):
        return java_double_text(node)
    return json.dumps(node, separators=(",", ":"), ensure_ascii=False)


def java_double_text(x: float) -> str:
    """Shortest double text in the Java layout: 1085.0, 1.0E7, 1.0E-4, NaN."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        s = repr(x)
        if "e" in s:
            s = format(x, "f")
        if "." not in s:
            s += ".0"
        return s
    mant, exp = repr(x).split("e") if "e" in repr(x) else (None, None)
    if mant is None:
        digits = format(x, ".17e")
        mant, exp = digits.split("e")
        mant = repr(float(mant))
    if "." not in mant:
        mant += ".0"
    return f"{mant}E{int(exp)}"


def decode(value):
    """(name, price, error) for one payload, by the consumer's rules."""
    if value is None or value == "":
        return None, None, "bad_json"
    dec = json.JSONDecoder(object_pairs_hook=dict, parse_constant=_reject_constant)
    s = value.lstrip(" \t\r\n")
    try:
        obj, _ = dec.raw_decode(s)
    except ValueError:
        return None, None, "bad_json"
    if not isinstance(obj, dict):
        return None, None, "bad_json"
    if "name" not in obj:
        return None, None, "missing_name"
    p = obj.get("price")
    if p is None or isinstance(p, (list, dict)):
        return None, None, "bad_price"
    if isinstance(p, bool):
        price = None
    elif isinstance(p, (int, float)):
        price = float(p)
    else:
        price = clean_price(p)
    if price is None:
        return None, None, "bad_price"
    return _text(obj["name"]), price, None
