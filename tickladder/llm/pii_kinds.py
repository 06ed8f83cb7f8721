"""Definitions of the PII kinds and the labeling functions that vote on their candidate spans."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cheap prefilters that let most texts skip a kind's full regex search.
PREFILTER_PATTERNS = {
    "at": "@",
    "digit": "[0-9]",
    "assignment": "[=:]",
    "key": "[0-9_]|AKIA",
    "any": "(?s).",
}


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Patterns are Java regexes. Possessive quantifiers prevent catastrophic backtracking and stack
    overflows.
    """

    name: str
    screen: str
    pattern: str  # matches candidate spans
    cues: str  # context keywords for this kind, separated by |
    is_valid: Callable[[Column], Column] | None = None
    is_base: bool = (
        False  # whether every valid candidate is PII, regardless of the votes
    )
    usual_form: str | None = None
    gazetteer: str = ""  # whitespace-separated entries
    gazetteer_key: str = r"\p{L}+"  # extracts lookup keys from the lowercased candidate
    needs_cue: bool = (
        False  # whether a candidate needs a cue, unless it matches `usual_form`
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.rlike(f"^{octet_pattern}$")
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.regexp_replace(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_CARD_CUES = "amex|card|carte|karte|mastercard|tarjeta|visa"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
# A card number after its first digit, either contiguous or grouped as printed on the card.
_CARD_REST = (
    "[0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)

KINDS = (
    PiiKind(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|e-?mail|mailto",
        is_valid=lambda value: F.lit(True),
        is_base=True,
        usual_form=r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
        gazetteer="at au br ca ch cn com de edu es eu fr gov in info io it jp mx net nl org uk us",
        gazetteer_key=r"(?<=\.)[a-z]++$",
    ),
    PiiKind(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|server",
        is_valid=_is_ip,
        is_base=True,
        usual_form=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
    ),
    PiiKind(
        "card",
        "digit",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        cues=_CARD_CUES,
        is_valid=_is_card,
        is_base=True,
        usual_form=r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}",
        gazetteer="22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 60 62 64 65",
        gazetteer_key="^(?:4|..)",
    ),
    PiiKind(
        "phone",
        "digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        is_valid=_is_phone,
        is_base=True,
        usual_form=r"\+[1-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,14}",
    ),
    # Next to another number, such as an expiry date, the two patterns above match too many digits.
    PiiKind(
        "card_number",
        "digit",
        rf"[3-6](?<![0-9].)(?:(?<=[0-9][ -].){_CARD_REST}|{_CARD_REST}(?=[ -][0-9]))",
        cues=_CARD_CUES,
        is_valid=_is_card,
        usual_form=r"(?:3[47]|4|5[1-5]|6[0245]).+",
    ),
    PiiKind(
        "phone_number",
        "digit",
        r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        r"(?=[ ().-]++[0-9])",
        cues=_PHONE_CUES,
        is_valid=_is_phone,
    ),
    PiiKind(
        "local_phone",
        "digit",
        r"(?=[0-9(])(?<![0-9+][ .-]?)(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
        r"(?![ .-]?[0-9])",
        cues=_PHONE_CUES,
        usual_form=r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}",
        needs_cue=True,
    ),
    PiiKind(
        "ssn",
        "digit",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="social security|ssn",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    PiiKind(
        "iban",
        "digit",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account|compte|cuenta|iban|konto",
        is_valid=_is_iban,
    ),
    PiiKind(
        "birth_date",
        "digit",
        r"[0-9](?<![0-9./-].)"
        r"(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})(?![0-9])",
        cues="birth|birthday|born|dob|geboren|nacid[ao]|naissance",
        needs_cue=True,
    ),
    PiiKind(
        "address",
        "digit",
        r"[0-9](?<![\p{L}0-9.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        cues="address|adresse|dirección|lives|resides|ship to",
        gazetteer="ave avenue blvd boulevard court drive lane place rd road square street way",
    ),
    PiiKind(
        "name",
        "any",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++"
        r"(?<!\b(?:Call|Contact|Dear|Dr|Frau|Hello|Herr|Hi|Madame|Mrs?|Ms))"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|prof|regards|señora?|signed",
        gazetteer="""
            alice barbara carlos carmen charles daniel david elizabeth emily emma françois hans
            jacques james jane javier jean jennifer jessica john josé joseph juan jürgen karen klaus
            laura linda lisa maria marie maría mary matthew michael miguel nancy olivia patricia
            paul peter pierre richard robert sarah sophie stefan susan thomas ursula william""",
    ),
    PiiKind(
        "key",
        "key",
        r"(?<![\w/+-])(?=AKIA|[\w/+-]{0,40}?(?:[0-9][A-Za-z]|[A-Za-z][0-9]))[\w/+-]{16,}+",
        cues="api[_ -]?key|bearer|key|secret|token",
        usual_form=r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:AIza|gh[opsu]_|sk[_-]|xox[abp]-).{16,}",
    ),
    PiiKind(
        "password",
        "assignment",
        r"""(?<=[=:] ?["']?)[^\s"']{6,}+""",
        cues="contraseña|mot de passe|passphrase|passwd|password|passwort|pwd",
        needs_cue=True,
    ),
)

# Keywords indicating that the number or code that follows is not PII.
_NON_PII_CUES = (
    "build|checksum|commit|digest|hash|invoice|isbn|md5|order|serial|sha[0-9-]*|version"
)


def _vote(is_positive: Column, is_negative: Column | bool = False) -> Column:
    return F.when(is_positive, 1).when(F.lit(is_negative), -1).otherwise(0)


def _is_preceded_by_cue(span: Column, cues: str) -> Column:
    """Check if a cue precedes the span, allowing one short word and non-word characters between."""
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W+\p{{L}}{{1,7}})?\W*$"
    )


def _checksum_vote(kind: PiiKind, span: Column) -> Column | None:
    return _vote(span["is_valid"], True) if kind.is_valid else None


def _format_vote(kind: PiiKind, span: Column) -> Column | None:
    if kind.usual_form is None:
        return None
    return _vote(span["is_valid"] & span["value"].rlike(f"^(?:{kind.usual_form})$"))


def _gazetteer_vote(kind: PiiKind, span: Column) -> Column | None:
    if not kind.gazetteer:
        return None
    keys = F.regexp_extract_all(F.lower(span["value"]), F.lit(kind.gazetteer_key), 0)
    return _vote(
        F.arrays_overlap(keys, F.split(F.lit(kind.gazetteer.strip()), r"\s+")), True
    )


def _cue_vote(kind: PiiKind, span: Column) -> Column:
    is_nonstandard = _format_vote(kind, span) == 0 if kind.usual_form else True
    return _vote(
        _is_preceded_by_cue(span, kind.cues), kind.needs_cue and is_nonstandard
    )


def _topic(kind: PiiKind, span: Column) -> Column:
    has_non_pii_cue = _is_preceded_by_cue(span, _NON_PII_CUES)
    context = F.concat_ws(" ", span["before"], span["after"])
    is_near_cue = context.rlike(rf"(?iu)(?<!\p{{L}})(?:{kind.cues})(?!\p{{L}})")
    return _vote(is_near_cue & ~has_non_pii_cue, has_non_pii_cue)


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain), or returns None for an unsupported kind.
LABELERS = {
    "checksum": _checksum_vote,
    "form": _format_vote,
    "gazetteer": _gazetteer_vote,
    "label": _cue_vote,
    "topic": _topic,
}
