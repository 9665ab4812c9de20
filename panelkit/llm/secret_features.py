"""Candidate patterns and feature extraction for secret scanning.

Everything here is a built-in Spark expression. A *finding* is a struct or row holding a document's
``path``, a ``candidate`` string from it, and the text ``before`` and ``after`` the candidate.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    from_json,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    try_element_at,
)

CONTEXT_CHARS = 48

# Skip values that are themselves URLs or assignments, so the values nested in them match instead.
_PLAIN_VALUE_LOOKAHEAD = r"(?![a-z+]{2,16}://|[A-Za-z_-]{2,40}=[^=\s\"']{6})"
_ASSIGNMENT_PATTERN = r"(?:=>|[=:])[ \t]{0,2}"
_UNQUOTED_CHAR_PATTERN = r"""[^\s"'`,;&]"""
_OPTION_PATTERN = (
    r"--[a-z-]{0,20}(?:pass|password|passwd|pwd|secret|token|key)|(?i:password) is"
)
_CANDIDATE_PATTERNS = (
    # A quoted value, the content of a tag, and the password in a URL.
    rf"""(?<=["'])(?<={_ASSIGNMENT_PATTERN}.){_PLAIN_VALUE_LOOKAHEAD}[^\s"']{{6,}}+(?=["'])""",
    rf"(?<=>){_PLAIN_VALUE_LOOKAHEAD}[^\s<>]{{6,}}+(?=</)",
    r"""(?<=:)[^\s"'@/:]{6,}+(?=@)""",
    # An unquoted value. An '&' is included unless it starts the next URL query parameter.
    rf"""(?<={_ASSIGNMENT_PATTERN}){_PLAIN_VALUE_LOOKAHEAD}(?![/=:>])(?=[^\s"'`,;]{{6}})"""
    rf"{_UNQUOTED_CHAR_PATTERN}++(?:&(?![\w.-]++=){_UNQUOTED_CHAR_PATTERN}*+){{0,8}}+",
    # The value of an option such as --password. Check the option's suffix first, as it is cheaper.
    r"""(?<=(?:ss|rd|wd|et|en|ey|is) |. ["'])"""
    rf"""(?<=(?:{_OPTION_PATTERN}) ["']?)(?!-)[^\s"']{{6,}}+""",
    # A long run of token characters anywhere, unless it is just a long word.
    r"(?![A-Za-z][a-z]*+(?![\w+/-]))[\w+/-]{16,}+(?:\.[\w+/-]{16,}+){0,4}+={0,2}",
)
_KEY_LABEL_PATTERN = "[A-Z ]{0,16}PRIVATE KEY-----"
_KEY_BLOCK_PATTERN = (
    rf"-----BEGIN {_KEY_LABEL_PATTERN}[A-Za-z0-9+/=\s\\]*+-----END {_KEY_LABEL_PATTERN}"
)

# Only values assigned to a password may contain spaces; elsewhere, words are matched individually.
_PASSWORD_NAME_PATTERN = (
    r"""(?i:pass|password|passwd|passphrase|pwd|secret)["']?[ \t]{0,2}"""
)
_PASSPHRASE_PATTERN = rf"""(?<=["'])(?<={_PASSWORD_NAME_PATTERN}{_ASSIGNMENT_PATTERN}.)[^\s"']++ [^"'\n]{{4,200}}+(?=["'])"""
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{_KEY_BLOCK_PATTERN}|{_PASSPHRASE_PATTERN}|(?=\S{{6}})(?:{'|'.join(_CANDIDATE_PATTERNS)}))"

# Token prefixes used by well-known providers.
_PROVIDER_PREFIX_PATTERN = (
    r"^(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|[rs]k_live_|sk-|xox[abp]-|-----BEGIN)"
)

# Words common in English, code identifiers and placeholders. Random keys rarely contain them.
DICTIONARY_WORDS = """
    access account address admin and api application args array auth base bin body buffer build
    cache change check class client code common config content context count create current data
    date default delete dev dir doc dummy element enabled env error event example factory false
    field file for form from function get group handler hash header here home host image import
    index info input insert item key lib line link list load local log main manager max message
    method min model module name new node none not null number object option output page param pass
    password path placeholder private project public put query read redacted replace request
    required response result return sample secret server service session set size source src start
    state status store string system test text that the this time todo token true type update url
    user util value var version view with word write xxx your
""".split()


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def extract_context_words(finding: Column) -> dict[str, Column]:
    """Extract lowercase words: all from the path, four before the candidate and two after it."""

    def tokenize(text: Column) -> Column:
        matches = regexp_extract_all(text, lit("[A-Z]?[a-z]+|[A-Z]+"), 0)
        return transform(matches, lambda word: lower(word))

    reversed_words = reverse(tokenize(finding["before"]))
    return {
        "path": tokenize(finding["path"]),
        "nearest": F.slice(reversed_words, 1, 1),
        "before": F.slice(reversed_words, 2, 3),
        "after": F.slice(tokenize(finding["after"]), 1, 2),
    }


def features(finding: Column, word_scores: Mapping[str, Mapping[str, float]]) -> Column:
    """Build the random forest's feature array for a finding.

    ``word_scores`` gives, per context location, how strongly each word indicates a secret.
    """
    candidate = finding["candidate"]
    before = finding["before"]
    length = F.length(candidate)

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / greatest(length, lit(1))

    def coverage_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(candidate, pattern, "")) / greatest(
            length, lit(1)
        )

    dictionary_pattern = "|".join(sorted(DICTIONARY_WORDS, key=len, reverse=True))
    coverage = [
        coverage_ratio(f"(?i){dictionary_pattern}"),
        coverage_ratio("[A-Za-z][a-z]{3,}+"),
    ]
    transitions = [
        match_rate("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
        match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("(?i)[b-df-hj-np-tv-z](?=[aeiou])"),
        match_rate(r"(.)(?=\1)"),
    ]
    char_classes = [
        "[0-9]",
        "[A-Z]",
        "[g-zG-Z]",
        "[-_./]",
        r"[<>{}()\[\]]",
        "[!#$%&*?@^]",
        " ",
    ]
    segment_lengths = transform(
        split(candidate, "[-_./ ]"), lambda segment: F.length(segment)
    )
    shape = [
        array_max(segment_lengths),
        candidate.rlike(_PROVIDER_PREFIX_PATTERN),
        *map(match_rate, char_classes),
    ]
    assignment_pattern = r"""(?:[=:>]|--[\w-]+)\s*["']?\z"""
    url_pattern = r"[?/]\S*\z"
    context_flags = [
        before.rlike(assignment_pattern),
        before.rlike(url_pattern),
        finding["after"].startswith("@"),
    ]
    context_scores = [
        coalesce(
            agg_func(_lookup_word_scores(words, word_scores.get(location, {}))), lit(0)
        )
        for location, words in extract_context_words(finding).items()
        for agg_func in (array_min, array_max)
    ]
    columns = [length, *coverage, *transitions, *shape, *context_flags, *context_scores]
    return array(*[column.cast("double") for column in columns])


def _lookup_word_scores(words: Column, scores: Mapping[str, float]) -> Column:
    score_map = from_json(lit(json.dumps(scores)), "map<string, double>")
    return bind_once(
        score_map,
        lambda lookup: transform(words, lambda word: try_element_at(lookup, word)),
    )
