"""PII detectors: regex patterns that propose candidate spans, and labeling functions that vote on them.

A labeler returns true, false, or null to abstain. No pattern's backtracking or recursion grows with text length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    get,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    transform,
    when,
)

from kerbline.llm.columns import find_matches

Labeler = Callable[[Column], Column]

LABELERS = ("shape", "checksum", "gazetteer", "cue", "neighbours")

# Gazetteers, written as regex alternations.
_EMAIL_TLDS = "com|org|net|edu|gov|info|io|au|ca|ch|de|es|fr|in|it|jp|nl|uk"
_ROLE_MAILBOXES = (
    "admin|contact|info|noreply|no-reply|postmaster|sales|support|webmaster"
)
_RESERVED_NETWORKS = r"0\.|10\.|127\.|169\.254\.|192\.168\.|255\."
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04678]|35|6011|62|65"
_CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_API_KEY_PREFIXES = "AKIA|AIza|gh[opsu]_|glpat-|[sp]k[-_]|xox[abp]-"
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Crescent|Drive|Lane|Place|Road|Rd|Square|Street|St|Terrace|Way"
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth"
    "|Emily|Emma|Fatima|François|George|Hans|Helen|Isabel|Jacques|James|Jane|Jean|Jennifer|John|José|Juan|Julia"
    "|Jürgen|Karen|Klaus|Laura|Linda|Luis|Maria|María|Marie|Mary|Michael|Michel|Miguel|Mohammed|Monika|Nicolas"
    "|Olivia|Patricia|Paul|Pedro|Peter|Pierre|Priya|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|William"
)
_NON_PERSON_WORDS = f"{_STREET_TYPES}|Bank|City|College|Company|Foundation|Hospital|Inc|Licen[cs]e|Ltd|School|University"
# Context words indicating that the following number or name is not PII.
_NEGATIVE_CUES = "build|checksum|commit|doi|invoice|isbn|md5|order|release|section|serial|sha[0-9]*|sku|version"
_CARD_CUES = "amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa"
_PHONE_CUES = "call|cell|fax|mobile?|phone|tel|telefon|teléfono|téléphone"


def _abstain(_: Column) -> Column:
    return lit(None).cast("boolean")


@dataclass(frozen=True)
class Detector:
    """Proposes matches of ``pattern`` as candidate PII spans of type ``kind``.

    ``hint`` is a cheaper prefilter pattern found in every text that has a match. Only ``plausible`` matches are
    voted on, and ``certain`` matches are PII regardless of the vote. ``cues`` are context words that typically
    precede such a span.
    """

    kind: str
    pattern: str
    hint: str
    cues: str
    shape: Labeler = _abstain
    checksum: Labeler = _abstain
    gazetteer: Labeler = _abstain
    plausible: Labeler = isnotnull
    certain: Labeler = _abstain

    def votes(self, left_context: Column, value: Column) -> Column:
        """Return an array with the votes of the first four ``LABELERS`` for a span."""
        cue_labeler = _regex_labeler(
            _preceding_cue_pattern(self.cues), _preceding_cue_pattern(_NEGATIVE_CUES)
        )
        return array(
            self.shape(value),
            self.checksum(value),
            self.gazetteer(value),
            cue_labeler(left_context),
        )


def vote_on_neighbours(left_context: Column, right_context: Column) -> Column:
    """Vote false if the span is part of a longer word, number or path; otherwise abstain."""
    return when(
        left_context.rlike(r"[\p{L}\p{N}_/]\z")
        | right_context.rlike(r"^(?:[\p{L}\p{N}_/]|[.,][0-9])"),
        False,
    )


def _regex_labeler(yes: str | None = None, no: str | None = None) -> Labeler:
    """Build a labeler that votes false if ``no`` matches, else true if ``yes`` matches, and otherwise abstains."""
    return lambda text: when(text.rlike(no or "(?!)"), False).when(
        text.rlike(yes or "(?!)"), True
    )


def _preceding_cue_pattern(cue_words: str) -> str:
    """Build a regex that matches when a cue word is among the last three words of a text."""
    return rf"(?iU)(?<!\p{{L}})(?:{cue_words})\W+(?:\w+\W+){{0,2}}$"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_count_labeler(min_digits: int, max_digits: int) -> Labeler:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = reverse(find_matches(value, "[0-9]")).cast("array<int>")
    terms = transform(
        digits,
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            get(doubled_digit_sums, digit)
        ),
    )
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def _passes_mod_97(value: Column) -> Column:
    rotated = find_matches(regexp_replace(value, "^(.{4})(.*)", "$2$1"), "[0-9A-Z]")
    numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _has_card_issuer(value: Column) -> Column:
    return value.rlike(f"^(?:{_CARD_ISSUERS})")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact|correo|courriel|e-?mail|mailto|write",
        shape=lambda value: value.rlike(r"\.[A-Za-z]{2,}+$"),
        gazetteer=_regex_labeler(
            rf"(?i)\.(?:{_EMAIL_TLDS})$", rf"(?i)^(?:{_ROLE_MAILBOXES})@"
        ),
        certain=isnotnull,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        cues="address|client|host|ip|server",
        shape=_is_ip_address,
        gazetteer=_regex_labeler(no=f"^(?:{_RESERVED_NETWORKS})"),
        certain=_is_ip_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        cues=_CARD_CUES,
        shape=_regex_labeler(
            r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})$",
            r"\b[0-9]{1,2}\b",
        ),
        checksum=_passes_luhn,
        gazetteer=_has_card_issuer,
        plausible=_digit_count_labeler(13, 19),
        certain=lambda value: _digit_count_labeler(16, 19)(value) & _passes_luhn(value),
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        shape=_digit_count_labeler(8, 15),
        gazetteer=_regex_labeler(rf"^\+(?:{_CALLING_CODES})", r"^\+0"),
        plausible=_digit_count_labeler(7, 17),
        certain=_digit_count_labeler(8, 15),
    ),
    # The two greedy patterns above also consume an adjacent number and then fail validation. These two cover that case.
    Detector(
        "card",
        r"(?<=[0-9] )[0-9]{16}(?![0-9])|(?<![0-9])[0-9]{16}(?= [0-9])",
        hint="[0-9]",
        cues=_CARD_CUES,
        checksum=_passes_luhn,
        gazetteer=_has_card_issuer,
    ),
    Detector(
        "phone",
        r"\+[0-9]{1,3} \(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?= (?:[ ().-]*+[0-9]){5})",
        hint="[0-9]",
        cues=_PHONE_CUES,
        gazetteer=_regex_labeler(rf"^\+(?:{_CALLING_CODES})"),
    ),
    Detector(
        "phone",
        r"(?<![\w+.-])(?<![0-9)] )(?:\([0-9]{2,4}\) ?|(?:[0-9]{3}|0[0-9]{1,4})[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        r"(?![ .-]?[0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        shape=_regex_labeler(
            r"^(?:\([0-9]+\) ?|[2-9][0-9]{2}[.-])[0-9]{3,4}[ .-][0-9]{4}$"
        ),
    ),
    Detector(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        hint=r"[\[(]",
        cues="contact|correo|courriel|e-?mail|write",
        shape=_regex_labeler(r"(?i)[\[(]dot[\])]"),
        gazetteer=_regex_labeler(rf"(?i)\b(?:{_EMAIL_TLDS})$"),
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint="[0-9]",
        cues="social security|ssn",
        shape=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint="[0-9]",
        cues="account|compte|cuenta|iban|konto",
        checksum=_passes_mod_97,
        gazetteer=_regex_labeler(f"^(?:{_IBAN_COUNTRIES})"),
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        hint="[0-9]",
        cues="apikey|bearer|key|passwd|password|secret|token",
        shape=_regex_labeler(no="(?:[_-][a-z]{2,12}){3}"),
        gazetteer=_regex_labeler(f"^(?:{_API_KEY_PREFIXES})"),
    ),
    Detector(
        "address",
        rf"\b[0-9]{{1,5}}[a-z]? (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREET_TYPES})\b",
        hint="[0-9]",
        cues="address|deliver|lives?|resides?",
        gazetteer=isnotnull,
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_GIVEN_NAMES}) |(?<=\b(?:Dr|Mr|Mrs|Ms|Mme|Sr|Sra)\. |\b(?:Frau|Herr) )"
        r"(?:\p{Lu}\p{Ll}++ )?)\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?",
        hint="",
        cues="contact|dear|dr|frau|herr|mme|mrs?|ms|name|signed|sra?",
        gazetteer=_regex_labeler(
            f"^(?:{_GIVEN_NAMES}) ", rf"\b(?:{_NON_PERSON_WORDS})$"
        ),
        shape=_regex_labeler(no=r"^(\S+) \1$"),
    ),
)
