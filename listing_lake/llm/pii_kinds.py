"""PII kind definitions: a regex that extracts candidates, and labelers that vote on them.

A labeler receives a candidate's ``value`` and ``context`` words, and returns 1 for PII, -1 for
non-PII, or 0 to abstain. No single labeler needs to be accurate on its own.

Patterns use possessive quantifiers and match only at the start of a run of their leading
characters. They find the same matches as the naive forms, but in linear time and without recursion
on very long runs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]


@dataclass(frozen=True)
class Kind:
    """Detection rules for one PII kind.

    ``hint`` is a prefilter regex: a text that does not match it cannot contain this kind. A
    candidate that satisfies the ``certain`` predicate is PII regardless of the votes.
    """

    name: str
    hint: str
    pattern: str
    labelers: Mapping[str, Labeler]
    certain: Callable[[Column], Column] | None = None


def extract_words(text: Column) -> Column:
    """Extract lowercase words (runs of letters) from a short text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _vote(in_favour: Column, against: Column) -> Column:
    return in_favour.cast("int") - against.cast("int")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(pattern) if pattern else F.lit(False)


def pattern_labeler(in_favour: str = "", against: str = "") -> Labeler:
    """Create a labeler that votes based on regex matches in the value."""
    return lambda candidate: _vote(
        _matches_pattern(candidate.value, in_favour),
        _matches_pattern(candidate.value, against),
    )


def predicate_labeler(predicate: Callable[[Column], Column]) -> Labeler:
    """Create a labeler that votes 1 if the value satisfies ``predicate``, and -1 otherwise."""
    return lambda candidate: 2 * predicate(candidate.value).cast("int") - 1


def gazetteer_labeler(in_favour: str = "", against: str = "") -> Labeler:
    """Create a labeler that votes based on keywords in the value."""
    return lambda candidate: _vote_by_words(
        extract_words(candidate.value), in_favour, against
    )


def context_labeler(in_favour: str, against: str = "") -> Labeler:
    """Create a labeler that votes based on keywords in the surrounding context."""
    return lambda candidate: _vote_by_words(candidate.context, in_favour, against)


def _vote_by_words(words: Column, in_favour: str, against: str) -> Column:
    def contains_any(keywords: str) -> Column:
        return (
            F.arrays_overlap(words, F.split(F.lit(keywords), " "))
            if keywords
            else F.lit(False)
        )

    return _vote(contains_any(in_favour), contains_any(against))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_device_address(value: Column) -> Column:
    """Check for a MAC address, a full IPv6 address, or a compressed one in a unicast host range."""
    compressed_ipv6 = r"([23]\w{3}|f[cd]\w\w|fe80)(:\w+)*::\w+(:\w+)*"
    return value.rlike(rf"(?i)^(\w\w(:\w\w){{5}}|\w+(:\w+){{7}}|{compressed_ipv6})$")


def _has_real_password(value: Column) -> Column:
    return ~value.rlike(r"(?i):([*x]+|[$<{\[].*|pass(word)?)$")


# Context keywords indicating that a number identifies an object rather than a person.
_NON_PII_KEYWORDS = (
    "article build invoice isbn item model order ref release serial sku ticket version"
)
# Context keywords for emails, network addresses, birth dates, cards, phone numbers and credentials.
_EMAIL_KEYWORDS = "contact courriel correo email mail mailto write"
_NETWORK_KEYWORDS = "address client host ip login server"
_BIRTH_KEYWORDS = "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
_PAYMENT_KEYWORDS = "amex card carte cvv karte mastercard tarjeta visa"
_PHONE_KEYWORDS = (
    "anruf appelez call cell dial fax mobile móvil phone tel telefon teléfono téléphone"
)
_CREDENTIAL_KEYWORDS = (
    "api apikey auth bearer credential key passphrase passwd password pwd secret token"
)
# Common given and family names in English, French, German and Spanish.
_GIVEN_NAMES = (
    "alice andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily "
    "emma françois hans isabel jacques james jane javier jean jennifer john josé juan julia "
    "karen klaus laura linda lisa luis maria marie mark mary michael miguel nicolas patricia paul "
    "peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
_FAMILY_NAMES = (
    "anderson becker brown davis doe dubois dupont durand fernández fischer garcia garcía "
    "gonzález johnson jones lópez martin martínez meyer miller moreau müller pérez rodríguez "
    "sánchez schmidt schneider smith taylor wagner weber williams wilson"
)
# Keywords found in the names of places, organisations and documents.
_NON_PERSON_KEYWORDS = (
    "avenue bank city company county foundation inc institute license ltd new north public "
    "road school south street the united university"
)
# Obfuscated forms of "@" and "." used to hide email addresses from scrapers.
_OBFUSCATED_AT_PATTERN = r"(?: at | ?[\[(]at[\])] ?)"
_OBFUSCATED_DOT_PATTERN = r"(?: dot | ?[\[(]dot[\])] ?)"

PII_KINDS = (
    Kind(
        "email",
        hint="@",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        certain=F.isnotnull,
        labelers={
            "ending": pattern_labeler(
                r"\.[A-Za-z]{2,}$", against=r"\.(\d+|gif|jpg|png|svg)$"
            ),
            "mailbox": gazetteer_labeler(
                "gmail gmx hotmail mail outlook yahoo", "info noreply support"
            ),
            "context": context_labeler(_EMAIL_KEYWORDS),
        },
    ),
    Kind(
        "ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=_is_ipv4_address,
        labelers={
            "range": predicate_labeler(_is_ipv4_address),
            "reserved": pattern_labeler(against=r"^(0|127|255)\."),
            "context": context_labeler(_NETWORK_KEYWORDS, _NON_PII_KEYWORDS),
        },
    ),
    Kind(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        certain=_is_card_number,
        labelers={
            "check_digit": predicate_labeler(_is_card_number),
            "layout": pattern_labeler(
                r"^[3-6]\d{3}([ -]\d{4}){3}$", against=r"^(.{0,12}|.{24,})$"
            ),
            "context": context_labeler(_PAYMENT_KEYWORDS, _NON_PII_KEYWORDS),
        },
    ),
    Kind(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        certain=_is_phone_number,
        labelers={
            "length": predicate_labeler(_is_phone_number),
            "layout": pattern_labeler(r"^\+[1-9]\d{0,2}([ .-]\(?\d{2,4}\)?){2,5}$"),
            "context": context_labeler(_PHONE_KEYWORDS, _NON_PII_KEYWORDS),
        },
    ),
    Kind(
        "local_phone",
        hint="[0-9]",
        pattern=r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\b0\d{1,4}(?:[ ./-]\d{2,4}){2,4}\b",
        labelers={
            "layout": pattern_labeler(
                r"^\(?[2-9]\d\d(\) ?|[.-])[2-9]", r"^\d\d[./-]\d\d[./-]\d+$"
            ),
            "toll_free": pattern_labeler(against=r"^\(?0?8(00|77|88)"),
            "context": context_labeler(_PHONE_KEYWORDS, _NON_PII_KEYWORDS),
        },
    ),
    Kind(
        # A card number adjacent to another number, which the "card" pattern merges into one match.
        "adjoining_card",
        hint="[0-9]",
        pattern=r"\b(?:\d{14,19}|[3-6]\d{3}(?:[ -]\d{4}){3})\b",
        labelers={
            "check_digit": predicate_labeler(_is_card_number),
            "context": context_labeler(_PAYMENT_KEYWORDS, _NON_PII_KEYWORDS),
        },
    ),
    Kind(
        "account",
        hint="[0-9]",
        pattern=r"\b(?:\d{3}-\d\d-\d{4}|[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?)\b",
        labelers={
            "issuer": pattern_labeler(
                r"^(AT|BE|CH|DE|ES|FR|GB|IT|NL|[0-8])", r"^(000|666|9)|-00-"
            ),
            "context": context_labeler(
                "account bank iban konto security social ssn", _NON_PII_KEYWORDS
            ),
        },
    ),
    Kind(
        "street",
        hint="[0-9]",
        pattern=r"\b\d{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        labelers={
            "way": gazetteer_labeler(
                "ave avenue blvd boulevard calle drive lane rd road rue street"
            ),
            "context": context_labeler(
                "address apartment apt lives living resides suite", _NON_PII_KEYWORDS
            ),
        },
    ),
    Kind(
        "birth_date",
        hint="[0-9]",
        pattern=r"\d(?<!\w\d)(?:\d?[./-]\d\d?[./-]\d{4}|\d{3}-\d\d-\d\d)\b",
        labelers={
            "century": pattern_labeler(against=r"\b(?!19|20)\d{4}"),
            "context": context_labeler(_BIRTH_KEYWORDS, _NON_PII_KEYWORDS),
        },
    ),
    Kind(
        "device_address",
        hint=r":\p{XDigit}{0,4}:",
        pattern=r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        labelers={
            "layout": predicate_labeler(_is_device_address),
            "context": context_labeler(_NETWORK_KEYWORDS, _NON_PII_KEYWORDS),
        },
    ),
    Kind(
        "spelled_email",
        hint=r"[\[(](?:at|dot)[\])]| dot ",
        pattern=(
            rf"(?<![\w.+-])[\w.+-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w+-]++){{0,3}}+"
            rf"{_OBFUSCATED_AT_PATTERN}[\w-]++(?:(?:{_OBFUSCATED_DOT_PATTERN}|\.)[\w-]++)++"
        ),
        labelers={
            "layout": pattern_labeler(
                r"[\[(]| dot (com|de|edu|es|fr|net|org|uk)$", r" at [\w.-]+$"
            ),
            "context": context_labeler(_EMAIL_KEYWORDS),
        },
    ),
    Kind(
        # The username and password in a URL or database connection string.
        "login",
        hint="://",
        pattern=r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)",
        labelers={
            "password": predicate_labeler(_has_real_password),
            "context": context_labeler(_CREDENTIAL_KEYWORDS),
        },
    ),
    Kind(
        "private_key",
        hint="-----BEGIN ",
        pattern=(
            r"-----BEGIN [A-Z0-9 ]++-----(?:\s++(?:[A-Za-z0-9+/=]{16,}+|[\w-]++: \S++))*+"
            r"(?:[\sA-Za-z0-9+/=]{0,40}+-----END [A-Z0-9 ]++-----)?"
        ),
        labelers={
            "label": predicate_labeler(lambda value: value.contains("PRIVATE KEY")),
            "context": context_labeler(_CREDENTIAL_KEYWORDS),
        },
    ),
    Kind(
        "secret",
        hint="[0-9=:]|[A-Z]{20}",
        pattern=(
            r"""(?:(?<=[=:]["'])|(?<=[=:] ["'])|(?<=[=:] )|(?<==))[^\s"',;]{8,}+"""
            r"|(?<![\w+/-])(?=[A-Za-z_+/-]*+\d|[A-Z]{20}\b)[\w+/-]{16,}+"
        ),
        labelers={
            "layout": pattern_labeler(
                against=r"^(\p{Lu}?\p{Ll}+|[\d-]+)[.!?]?$|^https?:"
            ),
            "issuer": pattern_labeler(
                r"^(A[KS]IA[A-Z0-9]{16}|AIza|eyJ|gh[opsu]_|sk[-_]|xox[abp]-)"
            ),
            "context": context_labeler(
                _CREDENTIAL_KEYWORDS, "checksum commit digest hash sha"
            ),
        },
    ),
    Kind(
        "name",
        hint=r" \p{Lu}",
        pattern=(
            r"\p{Lu}\p{Ll}++(?= \p{Lu})(?<!Call|Contact|Dear|Dr|Hello|Hi|Mr|Mrs|Ms)"
            r"(?: \p{Lu}\p{Ll}++){1,2}"
        ),
        labelers={
            "given_name": gazetteer_labeler(_GIVEN_NAMES, _NON_PERSON_KEYWORDS),
            "family_name": gazetteer_labeler(_FAMILY_NAMES),
            "echo": pattern_labeler(against=r"^(\S+) \1\b"),
            "context": context_labeler(
                "born dear dr frau herr madame monsieur mr mrs ms name señor"
            ),
        },
    ),
)
