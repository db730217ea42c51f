"""Definitions of personal data (PII) kinds: candidate patterns, validators, gazetteers and context cues.

Patterns use Java regex syntax. Quantifiers are possessive and match start positions are constrained, so long runs of
letters or digits are scanned in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alexander Alice Amanda Andrea Andreas Andrew Anna Anthony Antonio Barbara Brian Camille Carlos Carmen
    Catherine Charles Christian Christopher Claire Daniel David Diego Elizabeth Emily Emma Francisco François George
    Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Kevin Klaus Laura Linda Lisa Louis Lucía Luis Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel
    Monika Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sandra
    Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
"""
# Words indicating that a capitalised phrase is not a person's name.
NON_PERSON_WORDS = "Airport Bank College Company Foundation Hospital Institute License Museum School Street University"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton web yahoo"
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
# Words before or after a number that indicate a non-personal identifier or a measurement.
IDENTIFIER_CUES = "build checksum commit hash invoice isbn order part release section serial sku tracking version"
UNITS = "bytes GB kg km MB ms"


def any_of(words: str) -> str:
    """Build a regex alternation from a whitespace-separated word list."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    terms = F.transform(
        digits,
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    total = F.aggregate(
        terms.cast("array<int>"), F.lit(0), lambda acc, term: acc + term
    )
    return F.length(_extract_digits(value)).between(14, 19) & (total % 10 == 0)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum: with the first four characters moved to the end, the remainder must be 1."""
    characters = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[0-9A-Z]"), 0
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data. `pattern` extracts candidates from texts prefiltered by `hint`.

    `is_valid` validates a candidate's format. `known` and `impersonal` are gazetteer patterns matched against its text.
    `cues` and `counter_cues` are positive and negative context words before it; `sequels` and `counter_sequels` are
    those after it. For a `base` kind, valid matches are always accepted and invalid ones rejected, regardless of votes.
    """

    name: str
    pattern: str
    hint: str = "[0-9]"
    base: bool = False
    is_valid: Callable[[Column], Column] | None = None
    known: str = ""
    impersonal: str = ""
    cues: str = ""
    counter_cues: str = IDENTIFIER_CUES
    sequels: str = ""
    counter_sequels: str = UNITS


_NAME = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_MAIL_CUES = "contact e-mail email from mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_CARD_CUES = "account amex card carte karte konto mastercard tarjeta visa"
_CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[04-8]|6011|6[25])"
_PROVIDER = rf"{any_of(MAIL_PROVIDERS)}[0-9]*+\b"

PERSONAL_DATA_KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        base=True,
        is_valid=F.isnotnull,
        known=f"(?i)@{_PROVIDER}",
        impersonal=f"(?i)^{any_of(ROLE_MAILBOXES)}@",
        cues=_MAIL_CUES,
    ),
    PersonalDataKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        base=True,
        is_valid=lambda value: F.array_max(F.split(value, r"\.").cast("array<double>"))
        <= 255,
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        cues="client from host ip server",
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        base=True,
        is_valid=_is_card,
        known=_CARD_ISSUERS + ".{12}",
        cues=_CARD_CUES,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        base=True,
        is_valid=lambda value: F.length(_extract_digits(value)).between(10, 15),
        known=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)\b",
        cues=_PHONE_CUES,
        sequels="ext",
    ),
    PersonalDataKind(
        "local_phone",
        r"(?<![0-9.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|0[1-9](?:[ ./-]?[0-9]){8,9})(?![.-]?[0-9])",
        is_valid=lambda value: F.when(value.rlike(r"^(?:\(|[2-9])"), True),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)\b",
        cues=_PHONE_CUES,
        sequels="ext",
    ),
    PersonalDataKind(
        "spelled_email",
        r"(?i)(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"[\])]",
        is_valid=F.isnotnull,
        known=rf"(?i)[\])] ?{_PROVIDER}",
        impersonal=rf"(?i)^{any_of(ROLE_MAILBOXES)}\b",
        cues=_MAIL_CUES,
    ),
    PersonalDataKind(
        "account",
        r"(?<![0-9.-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![.-]?[0-9])",
        is_valid=lambda value: F.when(~value.contains(" "), True),
        known=_CARD_ISSUERS,
        cues=_CARD_CUES,
    ),
    PersonalDataKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        is_valid=_is_iban,
        cues="account iban konto",
    ),
    PersonalDataKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="id security ssn",
    ),
    PersonalDataKind(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{8,}+",
        known="^(?:AKIA|gh[pos]_|sk-|sk_live_|xox[bp]-).{16}",
        cues="apikey bearer key passwd password pwd secret token",
    ),
    PersonalDataKind(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}+(?: {_NAME}){{1,3}} {any_of(STREET_TYPES)}\b",
        known=f"{any_of(STREET_TYPES)}$",
        cues="address live lives resides",
    ),
    PersonalDataKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?=\p{{L}}++ \p{{Lu}})(?:{any_of(GIVEN_NAMES)} )?{_NAME}(?: \p{{Lu}}\.)? {_NAME}"
        rf"|(?<=(?:Mr|Mrs|Ms|Dr)\. ){_NAME})(?! \p{{Lu}}\p{{Ll}})",
        hint=r"\p{Lu}",
        known=f"^{any_of(GIVEN_NAMES)} ",
        impersonal=rf"\b{any_of(NON_PERSON_WORDS)}\b",
        cues="dear dr frau herr madame monsieur mr mrs ms name regards señor señora signed sincerely",
        counter_cues="saint san the",
        sequels="said says wrote",
        counter_sequels="GmbH Inc LLC Ltd",
    ),
)
