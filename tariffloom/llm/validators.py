"""Checksum and range validators that filter out false positives among identifier matches."""

import ipaddress
import math
import re
from collections import Counter
from datetime import date
from itertools import pairwise

# Luhn lookup table: the digit sum of each digit after doubling.
_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
# Checksum weights for an Australian tax file number (TFN).
_TAX_FILE_WEIGHTS = (1, 4, 3, 7, 5, 8, 6, 9, 10)
# Check letters for a Spanish identity number (DNI), indexed by the number modulo 23.
_SPANISH_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_SEPARATORS = str.maketrans("", "", " +().-")


def compact(text: str) -> str:
    """Strip separator characters from a formatted number."""
    return text.translate(_SEPARATORS)


def is_card_number(text: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    digits = compact(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(_LUHN_DOUBLES[int(digit)] for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether the account number passes the IBAN mod-97 check."""
    iban = compact(text)
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def is_phone_number(text: str) -> bool:
    """Return whether the number has 9 to 15 digits."""
    return 9 <= len(compact(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Return whether every octet is at most 255. Leading zeros are allowed."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check for an IPv6 address with a digit and 3+ groups, to exclude slices like ``1::2``."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3 and any(map(str.isdigit, text))


def is_social_security_number(text: str) -> bool:
    """Return whether the area, group and serial number are in the valid US SSN ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_tax_file_number(text: str) -> bool:
    """Return whether the nine digits pass the Australian TFN weighted mod-11 check."""
    pairs = zip(_TAX_FILE_WEIGHTS, compact(text), strict=True)
    return sum(weight * int(digit) for weight, digit in pairs) % 11 == 0


def is_spanish_identity_number(text: str) -> bool:
    """Return whether the eight digits are followed by the correct DNI check letter."""
    return _SPANISH_CHECK_LETTERS[int(text[:8]) % 23] == text[-1]


def is_french_insurance_number(text: str) -> bool:
    """Return whether the two check digits equal 97 - (the first 13 digits mod 97)."""
    number, check_digits = divmod(int(compact(text)), 100)
    return check_digits == 97 - number % 97


def is_date(text: str) -> bool:
    """Return whether the text is a valid date in Y-M-D, D-M-Y or M-D-Y order."""
    first, second, third = map(int, re.split("[./-]", text))
    if first > 31:
        return _is_valid_date(first, second, third)
    return _is_valid_date(third, second, first) or _is_valid_date(third, first, second)


def looks_random(text: str) -> bool:
    """Check for 4+ digit/non-digit transitions and Shannon entropy above 3 bits per character."""
    frequencies = [count / len(text) for count in Counter(text).values()]
    transitions = sum(a != b for a, b in pairwise(map(str.isdigit, text)))
    return transitions >= 4 and -sum(freq * math.log2(freq) for freq in frequencies) > 3


def _is_valid_date(year: int, month: int, day: int) -> bool:
    try:
        return bool(date(year, month, day))
    except ValueError:
        return False
