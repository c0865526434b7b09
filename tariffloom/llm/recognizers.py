"""Pattern-based recognizers for each supported type of personal data (PII)."""

import string
from collections.abc import Callable
from typing import NamedTuple

from tariffloom.llm import validators


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


def _with_word_boundaries(pattern: str) -> str:
    """Wrap the pattern so it does not match inside a longer word or number."""
    return rf"(?<!\w)(?<![0-9][./-])(?:{pattern})(?!\w)(?![./-][0-9])"


class Recognizer(NamedTuple):
    """A regex ``pattern`` and a ``confirm`` validator that detect spans of one ``kind`` of PII.

    A validated span has an initial confidence of ``score``, boosted by nearby context words
    (``cues``). Spans from a ``base`` recognizer are reported regardless of score. ``trigger`` is a
    cheap prefilter in RE2 syntax: only texts that match it are searched, so every valid span must
    contain a match.

    If ``lead`` is set, a match must be preceded by a run of those characters and is extended to
    include it. Starting the pattern with that run would take quadratic time on long words.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    cues: frozenset[str]
    confirm: Callable[[str], bool] = bool
    lead: str = ""
    base: bool = False


# Context words for each entity type in English, French, German and Spanish.
_EMAIL_CUES = _words("contact contacto correo courriel email kontakt mail mailto write")
_IP_CUES = _words("address adresse client dirección host ip ipv login server")
_CARD_CUES = _words(
    "amex card carte credit cvc cvv debit exp expiry kreditkarte mastercard tarjeta visa"
)
_PHONE_CUES = _words(
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_ACCOUNT_CUES = _words("account banco bank banque compte cuenta iban konto transfer")
_IDENTITY_CUES = _words(
    "dni identidad insee nif nir security social sociale ssn tax taxpayer tfn"
)
_BIRTH_CUES = _words(
    "birth birthday born dob geboren geburtsdatum nacida nacido naissance né née"
)
_SECRET_CUES = _words(
    "apikey authorization bearer contraseña key passwd password passwort secret token"
)

# Context words that indicate a number is not personal data.
NEGATIVE_CUES = _words(
    "build checksum commit dummy example firmware invoice isbn order part placeholder release "
    "sample section serial sku ticket tracking version"
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# Documented access key formats that can be identified by their prefix.
_ACCESS_KEYS = (
    "A[KS]IA[A-Z0-9]{16}",
    "gh[oprsu]_[A-Za-z0-9]{36}",
    "[rs]k_live_[A-Za-z0-9]{24,99}",
    "xox[abpr]-[A-Za-z0-9-]{20,99}",
)
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_OR_MONTH = "[0-3]?[0-9]"

# Unbounded quantifiers are possessive to keep matching linear in time and space on any input.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.9,
        cues=_EMAIL_CUES,
        lead=string.ascii_letters + string.digits + "._%+-",
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"\.[0-9]+\.[0-9]+\.",
        score=0.6,
        cues=_IP_CUES,
        confirm=validators.is_ipv4,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger=r"[0-9](?:[ -]?[0-9]){11}",
        score=0.7,
        cues=_CARD_CUES,
        confirm=validators.is_card_number,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        score=0.7,
        cues=_PHONE_CUES,
        confirm=validators.is_phone_number,
        base=True,
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "card",
        _with_word_boundaries(r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
        trigger=r"(?:[0-9]{4}[ -]?){4}",
        score=0.35,
        cues=_CARD_CUES,
        confirm=validators.is_card_number,
    ),
    # Without separators, a card number cannot be an accidental match in a list of short numbers.
    Recognizer(
        "card",
        _with_word_boundaries("[2-6][0-9]{14,15}"),
        trigger="[0-9]{15}",
        score=0.6,
        cues=_CARD_CUES,
        confirm=validators.is_card_number,
    ),
    # A phone number with an area code in parentheses, possibly followed by other digits.
    Recognizer(
        "phone",
        _with_word_boundaries(
            r"\+[0-9]{1,3} ?\([0-9]{1,4}\) ?[0-9]{3,4}[ .-]?[0-9]{3,4}"
        ),
        trigger=r"\+[0-9]{1,3} ?\(",
        score=0.6,
        cues=_PHONE_CUES,
        confirm=validators.is_phone_number,
    ),
    # A phone number without a country code.
    Recognizer(
        "phone",
        _with_word_boundaries(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}"
        ),
        trigger=r"[0-9](?:[ ).-]{0,2}[0-9]){8}",
        score=0.2,
        cues=_PHONE_CUES,
        confirm=validators.is_phone_number,
    ),
    Recognizer(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        trigger=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        cues=_IP_CUES,
        confirm=validators.is_ipv6,
    ),
    Recognizer(
        "iban",
        _with_word_boundaries(_IBAN),
        trigger="[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11}",
        score=0.9,
        cues=_ACCOUNT_CUES,
        confirm=validators.is_iban,
    ),
    Recognizer(
        "national_id",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        trigger="-[0-9]{2}-[0-9]{4}",
        score=0.5,
        cues=_IDENTITY_CUES,
        confirm=validators.is_social_security_number,
    ),
    Recognizer(
        "national_id",
        _with_word_boundaries(r"[0-9]{3}( ?)[0-9]{3}\1[0-9]{3}"),
        trigger="(?:[0-9]{3} ?){3}",
        score=0.25,
        cues=_IDENTITY_CUES,
        confirm=validators.is_tax_file_number,
    ),
    Recognizer(
        "national_id",
        _with_word_boundaries("[0-9]{8}-?[A-Z]"),
        trigger="[0-9]{8}-?[A-Z]",
        score=0.55,
        cues=_IDENTITY_CUES,
        confirm=validators.is_spanish_identity_number,
    ),
    Recognizer(
        "national_id",
        _with_word_boundaries(
            r"[12]( ?)[0-9]{2}\1[01][0-9]\1[0-9]{2}\1[0-9]{3}\1[0-9]{3} ?[0-9]{2}"
        ),
        trigger="[12](?: ?[0-9]){14}",
        score=0.6,
        cues=_IDENTITY_CUES,
        confirm=validators.is_french_insurance_number,
    ),
    Recognizer(
        "birth_date",
        _with_word_boundaries(
            f"{_YEAR}-[01][0-9]-[0-3][0-9]|{_DAY_OR_MONTH}[./-]{_DAY_OR_MONTH}[./-]{_YEAR}"
        ),
        trigger="[0-9][./-][0-9]{1,2}[./-][0-9]",
        score=0.2,
        cues=_BIRTH_CUES,
        confirm=validators.is_date,
    ),
    Recognizer(
        "secret",
        _with_word_boundaries("|".join(_ACCESS_KEYS)),
        trigger="|".join(_ACCESS_KEYS),
        score=0.8,
        cues=_SECRET_CUES,
    ),
    Recognizer(
        "secret",
        r"(?<![\w/+-])[A-Za-z0-9_/+-]{20,}+={0,2}",
        trigger="[A-Za-z0-9_/+-]{20}",
        score=0.2,
        cues=_SECRET_CUES,
        confirm=validators.looks_random,
    ),
)
