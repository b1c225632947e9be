"""Spark SQL expressions that extract candidate PII spans and their features from the `text` column.

Generators favour recall: they overlap, and most also match false positives such as order and version numbers. All spans
of a text stay in one array in its row, avoiding a shuffle. Offsets are in code points, and `end` is exclusive. Patterns
are possessive and anchored at the start of a run, which keeps matching linear and avoids stack overflows on long texts.
"""

from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 40

# Keywords that typically precede each PII kind, and keywords that precede non-PII numbers, in four languages.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv[46]|host|server|client|login|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "version|release|build|section|order|invoice|tracking|serial|isbn|ref|total|price|item|install|published|"
    "bestellung|rechnung|commande|facture|pedido|factura"
)


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. `certain` is a SQL predicate on span attributes `f` that accepts a match at any score."""

    kind: str
    pattern: str
    hint: str
    certain: str = "false"


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

# The hint is a cheap prefilter that every match contains. The full pattern only runs on texts that match the hint.
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        "@",
        "true",
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++",
        rf"{_AT}{_LABEL}++{_DOT}\w",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        "f.largest_number <= 255",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::{1,2}+[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        ":[0-9A-Fa-f]",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        "f.digits BETWEEN 16 AND 19 AND f.passes_luhn",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
        "[0-9]{4}",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", "f.digits BETWEEN 8 AND 15"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
        "[0-9]{2}",
    ),
)

# Model features of a candidate, as SQL expressions over its span attributes `f`.
FEATURES = (
    *(f"int(f.generator = {index})" for index in range(len(GENERATORS))),
    "(f.end - f.start)",
    "f.digits",
    "f.digit_groups",
    "f.largest_number",
    "f.dots",
    "f.dashes",
    "f.blanks",
    "f.first_character",
    "int(f.has_brackets)",
    "int(f.passes_luhn)",
    "int(f.has_cue)",
    "int(f.has_counter_cue)",
    "int(f.follows_contact)",
    "int(f.is_glued)",
)


def bind(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` in `body`, so it is evaluated once rather than at each reference."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_fn: str) -> str:
    """Build SQL for an inclusive prefix scan of an array with a binary function, in O(log n) passes."""
    step = f"transform(so_far, (own, i) -> if(i < stride, own, {combine_fn}(so_far[i - stride], own)))"
    strides = "transform(sequence(0, int(log2(greatest(size(items), 1)))), power -> shiftleft(1, power))"
    return bind(
        "items", values, f"aggregate({strides}, items, (so_far, stride) -> {step})"
    )


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn checksum of a digit string. The sum is a multiple of 10 for a valid number."""
    terms = f"transform(split(reverse({digits}), ''), (digit, i) -> (ascii(digit) - 48) * (1 + i % 2))"
    return (
        f"aggregate({terms}, 0, (total, term) -> total + if(term > 9, term - 9, term))"
    )


def candidates() -> str:
    """Build SQL for an array with the attributes of every candidate span in `text`, which must not be null."""
    numeric_spans = ", ".join(
        _candidate_spans_sql(index)
        for index, gen in enumerate(GENERATORS)
        if gen.kind != "email"
    )
    email_spans = ", ".join(
        _candidate_spans_sql(index)
        for index, gen in enumerate(GENERATORS)
        if gen.kind == "email"
    )
    return f"concat({email_spans}, if(text RLIKE '[0-9]', concat({numeric_spans}), array()))"


def _candidate_spans_sql(index: int) -> str:
    """Build SQL for one generator's candidate spans. Offsets are cumulative sums of the gap and match lengths."""
    generator = GENERATORS[index]
    ends = prefix_scan(
        "transform(matches, (value, n) -> length(gaps[n]) + length(value))", "try_add"
    )
    spans = f"""transform(matches, (value, n) -> named_struct(
        'value', value, 'end', ends[n], 'numbers', regexp_extract_all(value, '[0-9]+', 0),
        'before', right(gaps[n], {CONTEXT_CHARACTERS}), 'after', left(gaps[n + 1], 2)))"""
    spans = bind(
        "gaps", f"split(text, r'{generator.pattern}')", bind("ends", ends, spans)
    )
    matches = f"regexp_extract_all(text, r'{generator.pattern}', 0)"
    spans = bind("matches", matches, f"if(size(matches) > 0, {spans}, array())")
    return f"if(text RLIKE r'{generator.hint}', transform({spans}, m -> {_span_attributes_sql(index)}), array())"


def _span_attributes_sql(index: int) -> str:
    kind = GENERATORS[index].kind
    digits = "array_join(m.numbers, '')"
    return rf"""named_struct(
        'generator', {index}, 'kind', '{kind}', 'start', m.end - length(m.value), 'end', m.end,
        'digits', length({digits}),
        'digit_groups', size(m.numbers),
        'largest_number', zeroifnull(array_max(transform(m.numbers, number -> least(double(number), 1e6)))),
        'dots', regexp_count(m.value, r'\.'),
        'dashes', regexp_count(m.value, '[-/]'),
        'blanks', regexp_count(m.value, ' '),
        'first_character', least(ascii(m.value), 65),
        'has_brackets', m.value RLIKE r'[\[(]',
        'passes_luhn', length({digits}) BETWEEN 13 AND 19 AND {luhn_sum(digits)} % 10 = 0,
        'has_cue', m.before RLIKE r'(?iU)\b(?:{CONTEXT_KEYWORDS[kind]})\b',
        'has_counter_cue', m.before RLIKE r'(?iU)\b(?:{NEGATIVE_CONTEXT_KEYWORDS})\b',
        'follows_contact', m.before RLIKE r'@\w|\+[0-9]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]',
        'is_glued', m.before RLIKE r'(?:\w|[0-9][.,/-])\z' OR m.after RLIKE r'^(?:\w|[.,/-][0-9])')"""
