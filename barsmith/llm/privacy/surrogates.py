"""Keyed generation of surrogate values that preserve an entity's type, format, script and gender."""

import hmac
import string
import struct
import unicodedata
from collections.abc import Callable, Sequence
from itertools import count

from barsmith.llm.privacy.names import GENDER_ENDINGS, GENDER_OF_NAME, GIVEN_NAMES

# Failed attempts before a surrogate grows by one character, so that a small value space is never exhausted.
ATTEMPTS_PER_LENGTH = 12

# Vowels and consonants by script. Letters of other scripts are replaced with nearby Unicode code points.
_ALPHABETS = {
    "latin": ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    "cyrillic": ("аеиоуыэюя", "бвгджзклмнпрстфхцчш"),
    "greek": ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
}

Chooser = Callable[[Sequence], object]


def generate_surrogate(
    key: bytes, entity_type: str, value: str, attempt: int, owner: str | None = None
) -> str:
    """Return a normalized surrogate for ``value``. It is deterministic and cannot be derived without the key.

    For an email address based on a person's name, ``owner`` is their surrogate name formatted as a local part.
    """
    choose = _make_chooser(key, f"{attempt}\0{entity_type}\0{value}")
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if entity_type == "email":
        mailbox, _, domain = value.partition("@")
        return f"{_generate_mailbox(choose, mailbox, extra_length, owner)}@{_generate_domain(key, domain)}"
    return _GENERATORS[entity_type](choose, value, extra_length)


def match_surface_format(mention: str, entity_type: str, surrogate: str) -> str:
    """Format a surrogate with the separators and case of the mention it replaces."""
    if entity_type in ("secret", "ip"):
        return surrogate
    if entity_type in ("name", "email"):
        return (
            surrogate.upper()
            if mention.isupper()
            else surrogate.capitalize() if mention[0].isupper() else surrogate
        )
    characters = iter(surrogate.upper())
    return "".join(
        next(characters) if char.isalnum() else char for char in mention
    ) + "".join(characters)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )


def _make_chooser(key: bytes, context: str) -> Chooser:
    """Return a deterministic pseudorandom choice function seeded by the key and context."""
    seed = hmac.digest(key, context.encode(), "sha256")
    draws = (
        draw
        for block in count()
        for draw in struct.unpack("<16I", hmac.digest(seed, b"%d" % block, "sha512"))
    )
    return lambda options: options[next(draws) % len(options)]


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0].lower()


def _get_replacement_chars(char: str) -> Sequence[str]:
    """Return the candidate replacements for a character."""
    if char.isdecimal():
        return [chr(ord(char) - int(char) + digit) for digit in range(10)]
    if not char.isalpha():
        return char
    if _get_script(char) in _ALPHABETS:
        vowels, consonants = _ALPHABETS[_get_script(char)]
        letters = (
            vowels
            if unicodedata.normalize("NFD", char.lower())[0] in vowels
            else consonants
        )
        return letters.upper() if char.isupper() else letters
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    category = unicodedata.category(char)
    script = _get_script(char)
    return [
        other
        for other in block
        if (unicodedata.category(other), _get_script(other)) == (category, script)
    ]


def _scramble(choose: Chooser, value: str) -> str:
    return "".join(choose(_get_replacement_chars(char)) for char in value)


def _name(choose: Chooser, name: str, extra_length: int) -> str:
    """Pick another known given name if available, otherwise generate a name with a suffix of the same gender."""
    script = _get_script(name[0])
    if gender := GENDER_OF_NAME.get(name):
        if not extra_length:
            return choose(GIVEN_NAMES[gender, script])
        suffix = GENDER_ENDINGS[gender, script][0]
    else:
        suffixes = (
            end
            for ends in GENDER_ENDINGS.values()
            for end in ends
            if name.endswith(end) and name != end
        )
        suffix = max(suffixes, key=len, default="")
    stem = name.removesuffix(suffix)
    return _scramble(choose, stem[:2] * extra_length + stem) + suffix


def _generate_mailbox(
    choose: Chooser, mailbox: str, extra_length: int, owner: str | None
) -> str:
    if owner is None:
        return _scramble(choose, mailbox[0] * extra_length + mailbox)
    numeric_suffix = mailbox.removeprefix(mailbox.rstrip(string.digits))
    return owner + _scramble(choose, numeric_suffix + "0" * extra_length)


def _generate_domain(key: bytes, domain: str) -> str:
    """Map a domain to the same surrogate for all its addresses, preserving the subdomain hierarchy and the TLD."""
    label, _, parent = domain.partition(".")
    if not parent:
        return domain
    choose = _make_chooser(key, f"domain\0{domain}")
    return f"{_scramble(choose, label)}.{_generate_domain(key, parent)}"


def _generate_phone(choose: Chooser, digits: str, extra_length: int) -> str:
    """Generate a phone number, preserving the country code if the original is long enough to have one."""
    prefix_length = 0 if len(digits) <= 10 else 1 if digits[0] in "17" else 2
    return digits[:prefix_length] + _scramble(
        choose, digits[prefix_length:] + digits[-1] * extra_length
    )


def _generate_card(choose: Chooser, digits: str, extra_length: int) -> str:
    """Generate a card number with the same network digit that is Luhn-valid if and only if the original is."""
    payload = digits[0] + _scramble(choose, digits[1:-1] + digits[-1] * extra_length)
    return (
        payload
        + _get_replacement_chars(digits[-1])[
            (luhn_sum(digits) - luhn_sum(payload + "0")) % 10
        ]
    )


def _generate_iban(choose: Chooser, iban: str, extra_length: int) -> str:
    account = _scramble(choose, iban[4:] + "0" * extra_length)
    number = int("".join(str(int(char, 36)) for char in f"{account}{iban[:2]}00"))
    return f"{iban[:2]}{98 - number % 97:02d}{account}"


def _generate_ip(choose: Chooser, address: str, fallback_level: int) -> str:
    """Generate an IP with the same digit counts, falling back to any octets, then to an IPv6 documentation address."""
    if fallback_level > 2:
        return "2001:db8:" + ":".join(
            f"{choose(range(1, 1 << 16)):x}" for _ in range(6)
        )
    if ":" in address:
        # The first group identifies the address type. Preserve zeros so that the compressed form stays canonical.
        prefix, _, rest = address.partition(":")
        replacements = dict.fromkeys("123456789", "123456789") | dict.fromkeys(
            "abcdef", "abcdef"
        )
        return f"{prefix}:" + "".join(
            choose(replacements.get(char, char)) for char in rest
        )
    ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(choose(range(1, 255) if fallback_level else ranges[len(octet)]))
        for octet in address.split(".")
    )


def _generate_secret(choose: Chooser, secret: str, extra_length: int) -> str:
    secret += "0" * extra_length
    for hex_letters in ("abcdef", "ABCDEF"):
        if set(secret) <= set(string.digits + hex_letters):
            return "".join(
                choose(hex_letters if char in hex_letters else string.digits)
                for char in secret
            )
    return _scramble(choose, secret)


_GENERATORS = {
    "name": _name,
    "phone": _generate_phone,
    "national_id": _generate_phone,
    "card": _generate_card,
    "iban": _generate_iban,
    "ip": _generate_ip,
    "secret": _generate_secret,
}
