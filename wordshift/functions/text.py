"""Text constants and tokenizer expressions for the four token profiles.

All work stays in JVM expressions (regex, translate, higher-order array functions),
so tokenizing runs inside whole-stage code generation with no Python workers.

Profiles:
    ngram   lowercase, punctuation to spaces, plain words of 3+ ASCII letters,
            token-mode stopwords and seven markup words removed
    pairs   the ngram rules plus four more markup words and the wiki/cat/list affix rule
    bigram  punctuation deleted inside each token, lowercased; rejected tokens keep
            their slot as NULL so they break adjacency
    cased   edge punctuation stripped, case kept, line-mode stopwords and shape tests
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 31 ASCII punctuation characters other than the apostrophe.
PUNCT = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# Whitespace as Python's str.split() sees it, as a Java regex class body:
# U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000. U+200B is not whitespace.
WS_CLASS = (
    r"\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
TOKEN = f"[^{WS_CLASS}]+"
NON_BLANK = f"[^{WS_CLASS}]"

# Characters of Unicode Numeric_Type Decimal or Digit, as str.isdigit() tests them:
# \p{Nd}, the three Nd blocks newer than the JVM's Unicode tables (Tangsa, Kawi,
# Nag Mundari), and the Numeric_Type=Digit code points (superscripts, subscripts,
# Ethiopic and Kharoshthi digits, circled, parenthesized and dingbat digits).
DIGIT_CLASS = (
    r"\p{Nd}\x{16ac0}-\x{16ac9}\x{11f50}-\x{11f59}\x{1e4f0}-\x{1e4f9}"
    r"\x{b2}\x{b3}\x{b9}\x{1369}-\x{1371}\x{19da}\x{2070}\x{2074}-\x{2079}\x{2080}-\x{2089}"
    r"\x{2460}-\x{2468}\x{2474}-\x{247c}\x{2488}-\x{2490}\x{24ea}\x{24f5}-\x{24fd}\x{24ff}"
    r"\x{2776}-\x{277e}\x{2780}-\x{2788}\x{278a}-\x{2792}"
    r"\x{10a40}-\x{10a43}\x{10e60}-\x{10e68}\x{11052}-\x{1105a}\x{1f100}-\x{1f10a}"
)
DIGIT = f"[{DIGIT_CLASS}]"

ALPHA_WORD = r"\A[a-z]{3,}\z"
# A whole whitespace-separated token of three or more letters a-z, found in one regex
# pass: not preceded and not followed by a non-whitespace character.
ALPHA_TOKEN = f"(?<![^{WS_CLASS}])[a-z]{{3,}}(?![^{WS_CLASS}])"
URL_LIKE = r"\Awww\.|\.(com|org|edu)"
SYMBOL = r"[\\{}\[\]=+\-*/<>|^~]"

# HTML residue words dropped by the n-gram profile, and the longer list of the pairs profile.
MARKUP_NGRAM = ("div", "href", "html", "id", "li", "mw", "span")
MARKUP_PAIRS = MARKUP_NGRAM + ("cite", "hlist", "ref", "template")
# The pairs profile also drops tokens with these prefixes and suffixes.
PAIR_PREFIXES = ("wiki", "cat")
PAIR_SUFFIXES = ("list",)


def split_ws(line: Column) -> Column:
    """Whitespace-separated tokens of ``line``, in order (str.split() semantics)."""
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def is_blank(s: Column) -> Column:
    return ~s.rlike(NON_BLANK)


def strip_ws(s: Column) -> Column:
    """Remove leading and trailing whitespace (str.strip() semantics)."""
    return F.regexp_replace(s, f"\\A[{WS_CLASS}]+|[{WS_CLASS}]+\\z", "")


def not_listed(w: Column, words: Iterable[str] | None) -> Column:
    words = list(words or ())
    if not words:
        return F.lit(True)
    return ~w.isin(words)


def has_digit(w: Column) -> Column:
    return w.rlike(DIGIT)


def ngram_tokens_expr(line: Column, stopwords: Iterable[str] | None, markup=MARKUP_NGRAM) -> Column:
    """Lowercase, punctuation to spaces, split; keep words of 3+ letters a-z not listed."""
    spaced = F.translate(F.lower(line), PUNCT, " " * len(PUNCT))
    stop = list(stopwords or ())
    words = F.regexp_extract_all(spaced, F.lit(ALPHA_TOKEN), 0)
    return F.filter(words, lambda w: not_listed(w, stop) & not_listed(w, markup))


def pairs_tokens_expr(line: Column, stopwords: Iterable[str] | None) -> Column:
    """The n-gram profile with the longer markup list and the affix rule."""
    spaced = F.translate(F.lower(line), PUNCT, " " * len(PUNCT))
    stop = list(stopwords or ())
    words = F.regexp_extract_all(spaced, F.lit(ALPHA_TOKEN), 0)
    return F.filter(words, lambda w: not_listed(w, stop) & not_listed(w, MARKUP_PAIRS) & ~affix_hit(w))


def affix_hit(w: Column) -> Column:
    hit = F.lit(False)
    for p in PAIR_PREFIXES:
        hit = hit | w.startswith(p)
    for s in PAIR_SUFFIXES:
        hit = hit | w.endswith(s)
    return hit


def bigram_clean_expr(line: Column) -> Column:
    """Each whitespace token with every punctuation character deleted, then lowercased."""
    return F.transform(split_ws(line), lambda w: F.lower(F.translate(w, PUNCT, "")))


def bigram_slots_expr(line: Column, phrases: Iterable[str] | None) -> Column:
    """One slot per token: the cleaned token, or NULL when empty, listed or holding a digit."""
    stop = list(phrases or ())
    return F.transform(
        bigram_clean_expr(line),
        lambda w: F.when((F.length(w) == 0) | ~not_listed(w, stop) | has_digit(w), F.lit(None)).otherwise(w),
    )


def cased_strip_expr(line: Column) -> Column:
    """Each whitespace token with punctuation stripped from both ends, case kept."""
    return F.transform(split_ws(line), lambda w: F.btrim(w, F.lit(PUNCT)))


def cased_valid(w: Column, phrases: Iterable[str] | None) -> Column:
    """Shape tests of the cased profile, applied to the lowercase form of ``w``."""
    lw = F.lower(w)
    n = F.length(lw)
    return (
        (n > 0)
        & not_listed(lw, phrases)
        & ~has_digit(lw)
        & ~lw.rlike(URL_LIKE)
        & n.between(2, 25)
        & ~lw.rlike(SYMBOL)
        & (F.regexp_count(lw, F.lit("[a-z]")) >= F.greatest(F.lit(2), F.floor(n / 2)))
    )


def cased_tokens_expr(line: Column, phrases: Iterable[str] | None) -> Column:
    stop = list(phrases or ())
    return F.filter(cased_strip_expr(line), lambda w: cased_valid(w, stop))
