"""Shared SQL fragments for the DuckDB statements that state what the jobs return.

DuckDB's ``trim`` removes only spaces, so the statements strip Unicode white
space with an explicit character class: the Unicode White_Space characters
plus the ASCII separators 0x1C-0x1F.
"""

WS_RE2 = (r"[\t\n\x0b\x0c\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def duck_trim(expr: str) -> str:
    """DuckDB expression stripping Unicode white space from both ends."""
    return f"regexp_replace({expr}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"
