"""Extract candidate credentials and features that distinguish real secrets from hashes, names and placeholders."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARACTERS = 48
# Published access token formats for common cloud, code hosting, chat and payment services, plus JWTs.
TOKEN_FORMATS = (
    r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    r"gh[pousr]_[0-9A-Za-z]{20,}",
    r"glpat-[\w-]{20,}",
    r"xox[abprs]-[\w-]{10,}",
    r"[sr]k_(?:live|test)_\w{16,}",
    r"AIza[\w-]{30,}",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}",
)
# Components of a PEM or ASCII-armoured OpenPGP private key. Line breaks are escaped inside string literals.
KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
KEY_BREAK = r"(?:\s|\\[nr])*+"
KEY_HEADERS = rf"(?:{KEY_BREAK}(?:(?:Proc-Type|DEK-Info): [\w,-]++|(?:Version|Comment): [^\n\\]{{0,200}}+))*+"
KEY_LINES = rf"(?:{KEY_BREAK}[\w+/=]{{16,}}+)*+"
KEY_ENDING = rf"(?:{KEY_BREAK}[\w+/=]++){{0,2}}{KEY_BREAK}-----END {KEY_LABEL}"
# Each rule's named group captures the candidate. Rules favour recall, as the forest classifier drops false positives.
RULES = (
    rf"(?P<private_key>-----BEGIN {KEY_LABEL}{KEY_HEADERS}{KEY_LINES}(?:{KEY_ENDING})?)",
    rf"(?<![\w-])(?P<access_token>{'|'.join(TOKEN_FORMATS)})",
    r"://[^\s:/@]*+:(?P<url_password>[^\s/@]++)@",
    r"(?i:key|token|secret|password|passwd|pwd|credential)s?[\"']?[ \t]*+(?>=>|:=|[:=])[ \t]*+[\"']?"
    r"(?!-----BEGIN )(?P<assignment>[^\s\"',;]{6,})",
    r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])(?P<opaque>[\w+/-]{20,}={0,2})",
)
CANDIDATE_PATTERN = re.compile("|".join(RULES), re.ASCII)
PREFILTER_PATTERN = r"[0-9=:_]|AKIA|ASIA|AIza|eyJ|glpat-|xox.-|-----BEGIN"
"""Prefilter that is much faster than the full rules. Every rule match contains one of these patterns."""
KNOWN_FORMAT_PATTERN = re.compile("|".join((*TOKEN_FORMATS, "-----BEGIN")), re.ASCII)

# Words that are common in identifiers and placeholders.
DICTIONARY = """
    access account admin api app application auth base build cache change class client code config connection content
    context controller create data database default demo dev document dummy enter env environ error event example
    factory fake field file format get goes handler here host image index input insert item key list load local login
    main manager message model module name none null number object option page pass password path placeholder private
    process product project provider public read redacted release replace report request required resource response
    sample secret server service session set setting source static storage string system table test text the this todo
    token type undefined update user util value version view with word write your
""".split()
DICTIONARY_WORD_PATTERN = re.compile(
    "|".join(sorted(DICTIONARY, key=len, reverse=True))
)
DICTIONARY_BIGRAMS = frozenset(pair for word in DICTIONARY for pair in pairwise(word))
# Context keywords that indicate a credential, a harmless identifier and an example value, respectively.
CONTEXT_KEYWORDS = (
    frozenset(
        "key apikey token secret password passwd pwd credential credentials auth authorization bearer".split()
    ),
    frozenset(
        "commit revision sha md hash checksum digest etag integrity uuid trace request public cache".split()
    ),
    frozenset("example sample dummy fake placeholder replace your".split()),
)
# Path keywords that indicate production config, examples and generated files, respectively.
PATH_KEYWORDS = (
    frozenset("env config settings secrets credentials deploy prod production".split()),
    frozenset("test tests fixtures example examples sample docs readme md".split()),
    frozenset("lock sum min vendor dist assets svg".split()),
)


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


def candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping rule matches, each with surrounding context from the same line."""
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield Candidate(
            match.lastgroup,
            start,
            end,
            text[start:end],
            before.split("\n")[-1],
            after.split("\n")[0],
        )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", text)]


def extract_features(value: str, path: str, before: str, after: str) -> list[float]:
    """Compute a candidate's length, entropy, character, transition, dictionary coverage, path and context features."""
    length = max(len(value), 1)
    n_transitions = max(len(value) - 1, 1)
    classes = [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-"
        for c in value
    ]
    letter_bigrams = [
        bigram for bigram in pairwise(value.lower()) if "".join(bigram).isalpha()
    ]
    words_before = _split_words(before)
    words_after = _split_words(after)
    path_words = _split_words(path)
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(classes.count(char_class) / length for char_class in "9Aa-"),
        KNOWN_FORMAT_PATTERN.match(value) is not None,
        sum(prev != curr for prev, curr in pairwise(classes)) / n_transitions,
        sum(0 <= ord(curr) - ord(prev) <= 1 for prev, curr in pairwise(value))
        / n_transitions,
        sum(bigram in DICTIONARY_BIGRAMS for bigram in letter_bigrams)
        / max(len(letter_bigrams), 1),
        sum(map(len, DICTIONARY_WORD_PATTERN.findall(value.lower()))) / length,
        *(not keywords.isdisjoint(path_words) for keywords in PATH_KEYWORDS),
        *(not keywords.isdisjoint(words_before[-2:]) for keywords in CONTEXT_KEYWORDS),
        *(
            not keywords.isdisjoint(words_before[-5:] + words_after[:3])
            for keywords in CONTEXT_KEYWORDS
        ),
        before.rstrip("\"' \t").endswith(("=", ":", "=>")),
        after.startswith("@"),
    ]
