"""Pure-Python reference implementation of rule-based PII detection (the spans marked ``certain``)."""

import re

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(float(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern) in enumerate(PATTERNS.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
