"""Format-preserving pseudonymization of PII using only built-in Spark functions.

A regex finds candidates, a type-specific check validates them, and a keyed permutation maps each
valid value to another valid one. The mapping is deterministic across documents and runs, and
distinct values never collide. It needs no lookup table, and therefore no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoredesk.llm.feistel import FeistelCipher, let, cycle_walk
from scoredesk.plans.joins import unique_column_name

# Each character is replaced by one from the same alphabet. The upper- and lowercase alphabets are
# aligned, so a value maps to the same letters regardless of case.
_ACCENTED = "".join(
    letter for letter in map(chr, range(0xE0, 0xFF)) if letter.isalpha()
)
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
)
# Other characters are replaced within the same Unicode category and block of 128 code points.
_CATEGORIES = ("Ll", "Lu", "Lt", "Lm", "Lo", "Mn", "Mc", "Me", "Nd", "Nl", "No")
# Dates from 1900 to 2099 (exactly 17 * 4297 days) are permuted within that range. The same applies
# to each earlier and later range of equal length.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_WORD = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex and pseudonym function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    preceded_by: str = ""


def _unicode_block_alphabet(char: Column) -> Column:
    """Return the alphabet for a letter, mark or digit outside ``_ALPHABETS``, otherwise null."""
    block_start = F.ascii(char).bitwiseAND(-128)
    code_points = F.transform(
        F.sequence(block_start, block_start + 127), lambda cp: F.lpad(F.hex(cp), 8, "0")
    )
    block = F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")
    char_classes = F.lit(
        [rf"[\p{{{name}}}&&[^{_ACCENTED}{_ACCENTED.upper()}]]" for name in _CATEGORIES]
    )
    char_class = F.get(
        F.filter(char_classes, lambda pattern: F.regexp_like(char, pattern)), 0
    )
    return F.when(
        block_start > 0, F.array_join(F.regexp_extract_all(block, char_class, 0), "")
    )


def _permute_characters(
    text: Column, permute: FeistelCipher, any_script: bool = False
) -> Column:
    """Permute the letters and digits of ``text`` jointly, skipping and preserving separators."""
    alphabets = F.lit(list(_ALPHABETS))

    def with_alphabet(char: Column) -> Column:
        alphabet = F.get(F.filter(alphabets, lambda letters: letters.contains(char)), 0)
        if any_script:
            alphabet = F.coalesce(alphabet, _unicode_block_alphabet(char))
        return F.struct(char.alias("character"), alphabet.alias("alphabet"))

    def permute_parts(parts: Column) -> Column:
        def filter_permutable(items: Column) -> Column:
            return F.filter(items, lambda part: part.alphabet.isNotNull())

        def decode_char(symbols: Column, part: Column, position: Column) -> Column:
            symbol = F.get(
                symbols, F.size(filter_permutable(F.slice(parts, 1, position)))
            )
            replacement = F.substring(part.alphabet, symbol.cast("int") + 1, 1)
            return F.coalesce(replacement, part.character)

        symbols = F.transform(
            filter_permutable(parts), lambda p: F.position(p.character, p.alphabet) - 1
        )
        radices = F.transform(
            filter_permutable(parts), lambda part: F.length(part.alphabet)
        )
        return let(
            permute(symbols, radices),
            lambda permuted: F.array_join(
                F.transform(parts, lambda p, i: decode_char(permuted, p, i)), ""
            ),
        )

    return let(F.transform(F.split(text, ""), with_alphabet), permute_parts)


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\d"), 0).cast("array<int>")


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for the digits in ``payload``."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    terms = F.transform(
        F.reverse(_extract_digits(payload)),
        lambda d, i: F.when(i % 2 == 0, doubled[d]).otherwise(d),
    )
    return F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, d: acc + d), 10).cast(
        "string"
    )


def _pseudonymize_card(value: Column, permute: FeistelCipher) -> Column:
    payload = F.left(value, F.length(value) - 1)
    pseudonym = let(
        _permute_characters(payload, permute),
        lambda permuted: F.concat(permuted, _luhn_check_digit(permuted)),
    )
    return F.when(_luhn_check_digit(payload) == F.right(value, F.lit(1)), pseudonym)


def _pseudonymize_grouped_cards(value: Column, permute: FeistelCipher) -> Column:
    """Scan four-digit groups left to right, replacing each run of four that is a valid card number.

    A pseudonym must not create a valid card number starting up to three groups earlier, or the
    inverse pass would match that number first.
    """

    def get_window(text: Column, group_idx: Column) -> Column:
        return F.substr(text, group_idx * 5 + 1, F.lit(19))

    def is_valid_card(number: Column) -> Column:
        return _luhn_check_digit(F.left(number, F.lit(18))) == F.right(number, F.lit(1))

    def make_state(text: Column, next_group_idx: Column) -> Column:
        return F.struct(text.alias("text"), next_group_idx.alias("free"))

    def scan_group(state: Column, group_idx: Column) -> Column:
        def replace_card(text: Column) -> Column:
            return F.overlay(
                text,
                _pseudonymize_card(get_window(text, group_idx), permute),
                group_idx * 5 + 1,
            )

        def is_first_match(text: Column) -> Column:
            starts = F.sequence(F.greatest(state.free, group_idx - 3), group_idx)
            return F.forall(
                starts,
                lambda start: (start == group_idx)
                | ~is_valid_card(get_window(text, start)),
            )

        is_match = (group_idx >= state.free) & is_valid_card(
            get_window(state.text, group_idx)
        )
        return F.when(
            is_match,
            make_state(
                cycle_walk(state.text, replace_card, is_first_match), group_idx + 4
            ),
        ).otherwise(state)

    group_indices = F.sequence(F.lit(0), ((F.length(value) - 19) / 5).cast("int"))
    return F.aggregate(group_indices, make_state(value, F.lit(0)), scan_group).text


def _iban_pattern() -> str:
    """Build the IBAN regex, using known country lengths to avoid consuming a trailing number."""
    patterns = []
    for length, countries in _IBAN_COUNTRIES.items():
        n_groups, remainder = divmod(length - 4, 4)
        spaced = rf"(?: [A-Z\d]{{4}}){{{n_groups}}}" + (
            rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        )
        patterns.append(rf"(?:{countries.replace(' ', '|')})\d\d{spaced}")
    patterns.append(r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)")
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(patterns)})"


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two ISO 7064 check digits for a country code and account number."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    chars = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
    )
    return F.lpad(
        (98 - F.aggregate(chars, F.lit(0), update_remainder)).cast("string"), 2, "0"
    )


def _pseudonymize_iban(value: Column, permute: FeistelCipher) -> Column:
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    permuted_account = _permute_characters(account, permute)
    pseudonym = let(
        permuted_account,
        lambda bban: F.concat(country, _iban_check_digits(country, bban), bban),
    )
    return F.when(
        _iban_check_digits(country, account) == F.substring(value, 3, 2), pseudonym
    )


def _pseudonymize_phone(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving the world zone (the first digit after ``+``)."""
    zone = F.regexp_extract(value, r"^(\+\d)?", 0)
    number = _permute_characters(F.substr(value, F.length(zone) + 1), permute)
    return F.when(F.size(_extract_digits(value)).between(8, 15), F.concat(zone, number))


def _pseudonymize_email(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    tld = F.regexp_extract(value, r"\.[^.]+$", 0)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(_permute_characters(prefix, permute, any_script=True), tld)


def _pseudonymize_secret(value: Column, permute: FeistelCipher) -> Column:
    digits = F.transform(
        F.split(value, ""), lambda digit: F.conv(digit, 16, 10).cast("int")
    )
    permuted = permute(digits, F.array_repeat(F.lit(16), F.length(value)))
    hex_string = F.array_join(F.transform(permuted, lambda digit: F.hex(digit)), "")
    return let(
        hex_string,
        lambda upper: F.when(value.rlike("[A-F]"), upper).otherwise(F.lower(upper)),
    )


def _pseudonymize_ipv4(value: Column, permute: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    permuted = permute(octets, F.array_repeat(F.lit(256), 4))
    return F.when(
        F.array_max(octets) < 256, F.array_join(permuted.cast("array<string>"), ".")
    )


def _pseudonymize_ssn(value: Column, permute: FeistelCipher) -> Column:
    """Pseudonymize an SSN within valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (F.split(value, "-")[n].cast("int") for n in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid, let(permute(ranks, F.array(*map(F.lit, (898, 99, 9999)))), format_ssn)
    )


def _date_format(
    pattern: str, to_iso: str, from_iso: str, lowest_day: int = 1
) -> PiiFormat:
    """Build a date ``PiiFormat``. A date has the same pseudonym in all formats that can express it.

    If a format only matches days of the month from ``lowest_day`` onward, the permutation is
    cycle-walked until it produces such a date.
    """
    high, low = _DAY_RADICES

    def pseudonymize_date(value: Column, permute: FeistelCipher) -> Column:
        def permute_date(date: Column) -> Column:
            day_offset = F.pmod(
                F.datediff(date, F.lit(_FIRST_DAY).cast("date")), F.lit(high * low)
            )
            permuted = permute(
                F.array(F.floor(day_offset / low), day_offset % low), F.lit([high, low])
            )
            shift = let(permuted, lambda pair: pair[0] * low + pair[1]) - day_offset
            return F.date_add(date, shift.cast("int"))

        def is_representable(date: Column) -> Column:
            return F.year(date).between(1, 9999) & (F.day(date) >= lowest_day)

        date = F.regexp_replace(value, pattern, to_iso).try_cast("date")
        permuted_iso = cycle_walk(date, permute_date, is_representable).cast("string")
        return F.when(
            is_representable(date),
            F.regexp_replace(permuted_iso, r"(\d+)-(\d+)-(\d+)", from_iso),
        )

    return PiiFormat("date", pattern, pseudonymize_date)


def _digit_groups_pattern(separator: str) -> str:
    """Build a regex for three four-digit groups, plus any more that don't start another value."""
    other_separators = "[-./]" if separator == " " else "[./]"
    return rf"(?:{separator}\d{{4}}){{3}}(?:{separator}\d{{4}}(?!{_WORD}|@|{other_separators}\d| \d{{6}} ))*+"


_OCTET = r"(?:0|[1-9]\d{0,2})"
# When candidates overlap, the leftmost match takes precedence. Ties are broken by list order.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}\p{M}._%+-]{0,63}+"
        r"@(?:[\p{L}\p{N}\p{M}-]{1,63}+\.){1,126}\p{L}[\p{L}\p{M}]{1,62}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret",
        r"[0-9a-fA-F]{32,}+",
        _pseudonymize_secret,
        preceded_by=r"""(?<=(?i:token|secret|key|password)["']?\s?[=:]\s?["']?)""",
    ),
    PiiFormat("iban", _iban_pattern(), _pseudonymize_iban),
    PiiFormat("card", r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{5}", _pseudonymize_card),
    PiiFormat(
        "card",
        rf"\d{{4}}(?:{_digit_groups_pattern(' ')}|{_digit_groups_pattern('-')})",
        _pseudonymize_grouped_cards,
    ),
    PiiFormat(
        "ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _pseudonymize_ipv4
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _date_format(r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3", "$1-$2-$3"),
    _date_format(r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1", "$3.$2.$1"),
    _date_format(
        r"(1[3-9]|[23]\d)/(\d\d)/(\d{4})", "$3-$2-$1", "$3/$2/$1", lowest_day=13
    ),
    _date_format(r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2", "$2/$3/$1"),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}[ -]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){2,4}",
        _pseudonymize_phone,
    ),
)


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text`` and list the types of the replaced values in ``pii_kinds``.

    Covers email addresses in any script, hex secrets after a keyword such as ``token =``, IBANs and
    card numbers with valid check digits, IPv4 addresses, SSNs, phone numbers, and valid dates
    (2024-12-31, 31.12.2024, 12/31/2024, 31/12/2024) of any year. Matches that fail validation are
    left as is. Only values that actually change are listed, and multiple cards in one run of digits
    are listed once. Set ``inverse`` to restore the original values.

    The query plan contains hashes of ``key``, so anyone who can read it can reverse the pseudonyms.
    Null text stays null and gets an empty ``pii_kinds``. All rows and other columns are preserved.
    """
    if not key:
        raise ValueError("the key must not be empty")
    alternatives = "|".join(
        f"{fmt.preceded_by}(?:{fmt.pattern})" for fmt in PII_FORMATS
    )
    pattern = rf"(?<!{_WORD})(?:{alternatives})(?:(?!{_WORD})|(?<=-\d\d)(?=T\d\d))"
    docs = docs.drop("pii_kinds")
    matches_col = unique_column_name("_found", docs)

    def pseudonymize_match(value: Column) -> Column:
        case_expr = F.when(F.lit(False), None)
        for fmt in PII_FORMATS:
            pseudonym = fmt.pseudonym(value, FeistelCipher(key, fmt.kind, inverse))
            replacement = F.struct(
                value.alias("old"),
                pseudonym.alias("new"),
                F.lit(fmt.kind).alias("kind"),
            )
            case_expr = case_expr.when(
                value.rlike(rf"^(?:{fmt.pattern})$"), replacement
            )
        return case_expr

    def append_replacement(segment: Column, value: Column) -> Column:
        return F.concat(segment, F.coalesce(value.new, value.old, F.lit("")))

    text, matches = F.col("text"), F.col(matches_col)
    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    )
    replaced = F.filter(matches, lambda value: value.new != value.old)
    new_text = F.array_join(
        F.zip_with(F.split(text, pattern, -1), matches, append_replacement), ""
    )
    return (
        docs.withColumn(matches_col, F.transform(candidates, pseudonymize_match))
        .withColumns(
            {
                "text": F.when(F.size(replaced) > 0, new_text).otherwise(text),
                "pii_kinds": F.coalesce(replaced["kind"], F.array()),
            }
        )
        .drop(matches_col)
    )
