"""Regular expressions of the log grammars and extractors.

The classes are spelled out so that Java (Spark) and RE2 (DuckDB) read them
the same way and both follow the usual Unicode meaning:

* white space is every character Python's ``str.isspace`` accepts;
* a word character is a Unicode letter, a Unicode number or ``_``;
* a digit is a Unicode decimal digit;
* ``.`` is any character but a line feed.
"""

from __future__ import annotations

import re

# Unicode white space (the 29 characters of str.isspace).
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a list, for cheap membership tests.
WS_CHARS = [
    "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", " ", "\x85", "\xa0", "\u1680",
    *[chr(c) for c in range(0x2000, 0x200B)], "\u2028", "\u2029", "\u202f", "\u205f", "\u3000",
]
# Characters outside ASCII whose simple case folding is an ASCII letter, with
# those letters (dotted capital I, dotless i, long s, Kelvin sign).
ASCII_FOLDS_FROM = "\u0130\u0131\u017f\u212a"
ASCII_FOLDS_TO = "iisk"
# Anything but white space.
NON_WS = "[^" + WS[1:]
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"
ANY = r"[^\n]"


class Grammar:
    """The grammar patterns built from one set of character classes."""

    def __init__(self, ws: str, non_ws: str, word: str, non_word: str, digit: str):
        any_char = ANY
        # Year-less syslog time: three word characters, day and h:m:s digit runs.
        syslog_time = f"{word}{{3}}{ws}+{digit}+{ws}+{digit}+:{digit}+:{digit}+"
        # Host, process (shortest run that lets the rest match), optional [pid], colon.
        tail = f"{ws}+({non_ws}+){ws}+({non_ws}+?)(\\[({digit}+)\\])?:{ws}+({any_char}+)"
        # <pri>1 timestamp host app procid msgid sd message.
        self.rfc5424 = (
            f"^<({digit}+)>1{ws}+({non_ws}+){ws}+({non_ws}+){ws}+({non_ws}+){ws}+"
            f"({non_ws}+){ws}+({non_ws}+){ws}+(\\[{any_char}*?\\]|-){ws}*({any_char}*)"
        )
        # <pri>Mmm dd hh:mm:ss host proc[pid]: message.
        self.rfc3164 = f"^<({digit}+)>({syslog_time}){tail}"
        # Mmm dd hh:mm:ss host proc[pid]: message.
        self.auth_log = f"^({syslog_time}){tail}"
        # First IPv4-shaped token: four dot-joined runs of 1-3 digits between word boundaries.
        self.ipv4_token = f"(?<!{word})(?:{digit}{{1,3}}\\.){{3}}{digit}{{1,3}}(?!{word})"
        # The same without look-around, for engines that lack it; the address is group 1.
        self.ipv4_token_re2 = f"(?:^|{non_word})((?:{digit}{{1,3}}\\.){{3}}{digit}{{1,3}})(?:{non_word}|$)"
        # The word after the leftmost for/user/by keyword (any case, no word boundary needed).
        self.user_after_keyword = f"(?:for|user|by){ws}+({word}+)"
        # Text of exactly three white-space separated parts, optionally padded.
        self.three_parts = f"^{ws}*({non_ws}+){ws}+({non_ws}+){ws}+({non_ws}+){ws}*$"


# Patterns for any text, and equivalent ones that are faster on pure-ASCII text: Java looks single
# characters of a class up in one table, but tests its ranges one by one.
UNICODE = Grammar(WS, NON_WS, WORD, NON_WORD, DIGIT)
ASCII_WS = r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F ]"
ASCII = Grammar(ASCII_WS, "[^" + ASCII_WS[1:], "[A-Za-z0-9_]", "[^A-Za-z0-9_]", "[0123456789]")
# Searched for anywhere in a message, so they begin with one plain class that few positions pass.
ASCII.ipv4_token = r"[0-9](?<![A-Za-z0-9_][0-9])[0-9]{0,2}\.(?:[0-9]{1,3}\.){2}[0-9]{1,3}(?![A-Za-z0-9_])"
ASCII.user_after_keyword = (
    f"[BFUbfu](?:(?<=[Ff])[Oo][Rr]|(?<=[Uu])[Ss][Ee][Rr]|(?<=[Bb])[Yy]){ASCII_WS}+([A-Za-z0-9_]+)"
)

RFC5424 = UNICODE.rfc5424
RFC5424_GROUPS = {"priority": 1, "timestamp": 2, "hostname": 3, "process": 4, "pid": 5, "message": 8}
RFC3164 = UNICODE.rfc3164
RFC3164_GROUPS = {"priority": 1, "timestamp": 2, "hostname": 3, "process": 4, "pid": 6, "message": 7}
AUTH_LOG = UNICODE.auth_log
AUTH_LOG_GROUPS = {"timestamp": 1, "hostname": 2, "process": 3, "pid": 5, "message": 6}
IPV4_TOKEN = UNICODE.ipv4_token
IPV4_TOKEN_RE2 = UNICODE.ipv4_token_re2
USER_AFTER_KEYWORD = UNICODE.user_after_keyword
THREE_PARTS = UNICODE.three_parts

# A full ISO-8601 date-time: date, 'T' or space, time, optional fraction and zone.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
# A year-less syslog time with single spaces and the day padded to two characters: ``Jan  8 01:00:00``.
PADDED_SYSLOG_TIME = r"^[!-~]{3} [ !-~][!-~] [!-~]{8}\z"
ISO_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def java_case_insensitive(pattern: str) -> str:
    """Case-insensitive form of a pattern for Java, with Unicode case folding."""
    return "(?iu)" + pattern


def phrase_alternation(phrases: list[str]) -> str:
    """A pattern matching any of the plain phrases."""
    return "(?:" + "|".join(re.escape(p).replace("\\ ", " ") for p in phrases) + ")"
