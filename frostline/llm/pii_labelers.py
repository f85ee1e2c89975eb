"""Candidate PII span extraction, and the regex, gazetteer and context labelers that vote on each candidate.

Patterns use possessive quantifiers and anchored starts so that the JVM matches them in linear time and without
recursion, even on very long runs of digits or letters.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.llm.expressions import let, running

CONTEXT_CHARS = 40

# Gazetteers and context keywords. Each entry is a case-insensitive regex.
GIVEN_NAMES = """
    Ahmed Alejandro Alice Andreas Anna Antonio Camille Carlos Carmen Charles Daniel David Elena Elizabeth Emily Emma
    Fatima Francisco François Hans Isabel Ivan James Jane Javier Jean Jennifer Jessica John José Juan Julia Jürgen
    Klaus Laura Linda Lucía Manuel Maria María Marie Mary Michael Mohammed Monika Nathalie Nicolas Olga Olivia
    Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Wei William Wolfgang Yuki"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Davis Dubois Dupont Durand Fernández Fischer García Garcia González Hoffmann
    Ivanov Johnson Jones Khan Kim Kumar Laurent Lefebvre López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel
    Pérez Rodríguez Rossi Sánchez Schmidt Schneider Silva Singh Smith Taylor Wagner Wang Weber Williams Wilson Zhang"""
STREET_TYPES = "Avenue Ave Boulevard Blvd Close Court Crescent Drive Lane Place Road Rd Square Street Terrace Way"
MAIL_PROVIDERS = (
    r"(?:aol|gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\W+(?:dot\W+)?\w+"
)
CARD_ISSUERS = "3[47] 4 5[1-5] 6011"
NON_PII_WORDS = """
    the and with from this der und les des los las una apache commons company corporation county foundation general
    institute licen[cs]e limited national new public software states united university version
    january february march july september october november december example localhost no-?reply placeholder"""
NON_PII_CUES = r"build checksum commit doi hash invoice isbn issn md5 order revision serial sha-?\d* ticket version"
NON_PII_SUFFIXES = "bytes corp eur gmbh inc kg km llc ltd usd"

_CARD_CUES = "amex card carte karte mastercard tarjeta visa"
_MAIL_CUES = "contact correo courriel e-?mail mail write"
_PHONE_CUES = "call cell contact fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
_PLACEHOLDER_PATTERN = r"(?i)(\w)(?:[ .-]?\1){6}|1234-?56-?789|123-45-6789"


@dataclass(frozen=True)
class PiiRecognizer:
    """The pattern and labeler configuration for one PII format.

    ``pattern`` extracts candidates from texts that pass the cheaper ``hint`` prefilter. The regex labeler votes
    positive for ``well_formed`` candidates. If that validation is ``strict``, such as a checksum, another labeler
    votes negative for the rest. Well-formed candidates from a ``certain`` recognizer are PII regardless of the votes.
    """

    kind: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    starts: str = ""
    ends: str = ""
    hint: str = "[0-9]"
    strict: bool = False
    certain: bool = False


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(f"^(?:{pattern})$")


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(10, 15)


def _is_card(span: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = F.regexp_extract_all(F.reverse(span), F.lit("[0-9]"), 0)
    luhn_sum = F.aggregate(
        F.transform(digits, apply_luhn_weight),
        F.lit(0),
        lambda total, value: total + value,
    )
    return F.length(_extract_digits(span)).between(14, 19) & (luhn_sum % 10 == 0)


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    characters = F.regexp_extract_all(
        F.regexp_replace(span, "^(.{4})(.*)", "$2$1"), F.lit("[0-9A-Z]"), 0
    )
    return F.aggregate(characters, F.lit(0), update_mod97) == 1


RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True),
        _MAIL_CUES,
        ends=MAIL_PROVIDERS,
        hint="@",
        certain=True,
    ),
    PiiRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        "address client host ip server",
        strict=True,
        certain=True,
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card,
        _CARD_CUES,
        CARD_ISSUERS,
        strict=True,
        certain=True,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        _PHONE_CUES,
        starts=r"\+1 \+3[349] \+4[49]",
        certain=True,
    ),
    PiiRecognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        _matches(r".*\W[a-z]{2,6}"),
        _MAIL_CUES,
        starts=GIVEN_NAMES,
        ends=f"{MAIL_PROVIDERS} com edu net org",
        hint=r"at[)\]]",
    ),
    PiiRecognizer(
        "phone",
        r"(?<![\w+(.-])(?<![0-9)][ /])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?<=[0-9 ()./-]{10})(?![\w-])",
        _matches(
            r"\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){8,9}"
        ),
        _PHONE_CUES,
        starts=r"\([0-9]{3,5}\) 0[67]\W 01[5-7] 020 030 089",
    ),
    # Catch card numbers next to another number, such as an expiry date, where the combined match above fails validation.
    PiiRecognizer(
        "card",
        r"(?<![\w.])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?!\w)",
        _is_card,
        _CARD_CUES,
        starts=CARD_ISSUERS,
        strict=True,
    ),
    PiiRecognizer(
        "national_id",
        r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}-?[A-Z]|[A-Z]{2}[0-9]{6}[A-D])(?![\w-])",
        _matches(r"(?!000|666|9[0-9]{2}-|.{4}00-|.{7}0000).*"),
        "dni id insurance nif passport security ssn",
    ),
    PiiRecognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_iban,
        "account bank compte cuenta iban konto",
        starts="AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE",
        strict=True,
    ),
    PiiRecognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        _matches(
            r"(?=.*[a-fA-F])\p{XDigit}{32,}+|(?=.*[A-Z])(?=.*[a-z]).*|[A-Z]{4}[A-Z0-9]{16}"
        ),
        "api_?key auth authorization bearer credential key passwd password secret token",
        starts="AKIA AIza gh[pousr]_ glpat- [ps]k[-_] xox[abp]-",
    ),
    PiiRecognizer(
        "address",
        r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: \p{Lu}\p{Ll}++){2,4}+",
        _matches(r"[1-9][0-9]{0,3}[A-Za-z]?(?: \p{L}+){2,3}"),
        "address deliver lives living resides ship",
        ends=STREET_TYPES,
    ),
    PiiRecognizer(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+(?! \p{Lu}\p{Ll})",
        _matches(r".* \p{Lu}\. .*"),
        "author dear dr frau herr mme monsieur mr mrs ms name named patient prof regards señor señora signed sincerely",
        starts=" ".join(rf"{name}\s" for name in GIVEN_NAMES.split()),
        ends=FAMILY_NAMES,
        hint="",
    ),
)

POSITIVE_LABELERS = ("well_formed", "listed_start", "listed_end", "cue")
NEGATIVE_LABELERS = ("malformed", "listed_impersonal", "impersonal_context")
AUXILIARY_FEATURES = (
    "quoted",
    "assigned",
    "starts_sentence",
    "ends_clause",
    "long",
    "separated",
)
FEATURES = (*POSITIVE_LABELERS, *NEGATIVE_LABELERS, *AUXILIARY_FEATURES)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a non-null text as an array of structs.

    ``start`` and ``end`` are code point offsets, ``finder`` is an index into ``RECOGNIZERS``, ``certain`` marks spans
    that are PII regardless of the votes, and ``features`` holds a boolean for each name in ``FEATURES``.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in RECOGNIZERS))

    def run_recognizers(bound_text: Column, hint_matches: Column) -> Column:
        span_arrays = [
            F.when(
                hint_matches[hints.index(recognizer.hint)],
                _find_spans(bound_text, recognizer, recognizer_index),
            )
            for recognizer_index, recognizer in enumerate(RECOGNIZERS)
        ]
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    return let(
        text,
        lambda bound_text: let(
            F.array(*map(bound_text.rlike, hints)),
            lambda hint_matches: run_recognizers(bound_text, hint_matches),
        ),
    )


def _find_spans(
    text: Column, recognizer: PiiRecognizer, recognizer_index: int
) -> Column:
    """Find one recognizer's candidates. Spark returns no match offsets, so sum the match and gap lengths instead."""

    def build_candidates(spans: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            span = spans[i]
            left_context = F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            features = _extract_features(
                recognizer,
                span,
                left_context,
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS),
            )
            return F.struct(
                (end - F.length(span)).alias("start"),
                F.lit(recognizer_index).alias("finder"),
                end.alias("end"),
                (F.lit(recognizer.certain) & features["well_formed"]).alias("certain"),
                F.array(*(features[name] for name in FEATURES)).alias("features"),
            )

        offset_deltas = F.transform(
            spans, lambda span, i: F.length(gaps[i]) + F.length(span)
        )
        return F.transform(running(offset_deltas, operator.add), build_candidate)

    def locate_matches(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_candidates(spans, gaps),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _extract_features(
    recognizer: PiiRecognizer, span: Column, left_context: Column, right_context: Column
) -> dict[str, Column]:
    well_formed = recognizer.well_formed(span)
    return {
        "well_formed": well_formed,
        "listed_start": span.rlike(f"^{_alternation_pattern(recognizer.starts)}"),
        "listed_end": span.rlike(
            rf"(?<!\p{{L}}){_alternation_pattern(recognizer.ends)}$"
        ),
        "cue": _has_trailing_keyword(left_context, recognizer.cues),
        "malformed": span.rlike(_PLACEHOLDER_PATTERN)
        | (F.lit(recognizer.strict) & ~well_formed),
        "listed_impersonal": span.rlike(_whole_word_pattern(NON_PII_WORDS)),
        "impersonal_context": _has_trailing_keyword(left_context, NON_PII_CUES)
        | right_context.rlike(f"^,? ?{_whole_word_pattern(NON_PII_SUFFIXES)}"),
        "quoted": left_context.rlike("[\"']$") & right_context.rlike("^[\"']"),
        "assigned": left_context.rlike("[:=] *[\"']?$"),
        "starts_sentence": left_context.rlike(r"(?:^|[.!?\n]) *\z"),
        "ends_clause": right_context.rlike(r"^(?:[.,;)\n]|\z)"),
        "long": F.length(span) >= 24,
        "separated": span.rlike("[./-]"),
    }


def _alternation_pattern(keywords: str) -> str:
    return f"(?iu:{'|'.join(keywords.split())})" if keywords else "(?!)"


def _whole_word_pattern(keywords: str) -> str:
    return rf"(?<!\p{{L}}){_alternation_pattern(keywords)}(?!\p{{L}})"


def _has_trailing_keyword(context: Column, keywords: str) -> Column:
    """Check whether any of the last three words in ``context`` matches a keyword."""
    return context.rlike(
        rf"{_whole_word_pattern(keywords)}\P{{L}}*+(?:\p{{L}}++\P{{L}}*+){{0,2}}$"
    )
