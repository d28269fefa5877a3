"""Find credentials in texts, by their form and by their randomness, with SQL functions alone.

Three patterns find the well-known forms. Beyond those, every long run of key characters is a candidate. Unless the
allow-list explains it, a window slides over each of its stretches of one character class, and the candidate is a
secret if some window's Shannon entropy reaches the threshold of that class. All of it is one projection: nothing
is shuffled, so no key can be hot.
"""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.llm.spans import let, replace_spans, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A known form of secret: the matches of ``pattern`` in which ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet, and the bits per character from which a ``window`` of it counts as random."""

    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
ENTROPY_CANDIDATE_PATTERN = SecretPattern(
    "entropy", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
)

# Hexadecimal, base 32 or 36 in either case, and base 64. About 19 in 20 random windows of a class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.8),
)

# Candidates that may look random but are harmless.
ALLOW_LIST = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    "^(md5|sha[0-9]+)-",  # integrity digests
    "(?i)example|placeholder|changeme|redacted|your[_-]|xxxxxx",  # stand-ins
    "(?i)abcdefgh|01234567|12345678",  # alphabets
    "^[0-9+/_-]+$",  # numbers and dates
    "^(?:[A-Z]?[a-z]{2,}+|[+/_-])++[0-9]{0,4}$",  # words and names in camel case
    "^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]{0,4}+(?:[+/_-]++|=*$))++$",  # paths, slugs and constants
)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """The greatest Shannon entropy, in bits per character, of any ``window`` characters of ``run``.

    With counts c the entropy is log2(w) - sum(c log2 c) / w. A step of the window changes two counts, and the sum
    is corrected for those two alone. A run shorter than the window gives null.
    """

    def weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def state(counts: Column, total: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(old: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        rising = F.get(old["counts"], enters)
        falling = F.get(old["counts"], leaves)
        change = (
            weight(rising + 1)
            - weight(rising)
            + F.coalesce(weight(falling - 1) - weight(falling), F.lit(0.0))
        )
        total = old["total"] + F.when(enters != leaves, change).otherwise(0.0)
        counts = F.transform(
            old["counts"],
            lambda n, at: n + (at == enters).cast("int") - (at == leaves).cast("int"),
        )
        return state(counts, total, F.when(step["full"], F.least(old["least"], total)))

    def steps(letters: Column) -> Column:
        return F.transform(
            letters,
            lambda letter, place: F.struct(
                letter.alias("enters"),
                F.coalesce(F.get(letters, place - window), F.lit(-1)).alias("leaves"),
                (place >= window - 1).alias("full"),
            ),
        )

    letters = F.transform(
        F.split(run, ""), lambda letter: F.position(letter, F.lit(alphabet)) - 1
    )
    empty = state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
    )
    return (
        F.log2(F.lit(window))
        - F.aggregate(let(letters, steps), empty, slide)["least"] / window
    )


def _has_high_entropy(candidate: Column, classes: Sequence[CharacterClass]) -> Column:
    def in_class(kind: CharacterClass) -> Column:
        stretches = F.regexp_extract_all(
            candidate, F.lit(f"[{re.escape(kind.alphabet)}]{{{kind.window},}}"), 0
        )
        return F.exists(
            stretches,
            lambda run: max_window_entropy(run, kind.alphabet, kind.window)
            >= kind.min_bits,
        )

    return reduce(operator.or_, map(in_class, classes), F.lit(False))


def _find_matches(text: Column, form: SecretPattern, rank: int) -> Column:
    """The leftmost, non-overlapping matches of a form. Offsets are the running lengths of matches and gaps."""

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(form.kind),
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()), match.alias("match")
        )

    def located(found: Column) -> Column:
        gaps = F.when(
            F.size(found) > 0, F.slice(F.split(text, form.pattern), 1, F.size(found))
        ).otherwise(found)
        ends = prefix_scan(
            F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match))
        )
        return F.zip_with(found, ends, span)

    def long_enough(found: Column) -> Column:
        return (
            F.length(F.regexp_extract(found["match"], form.pattern, form.group))
            >= form.min_length
        )

    spans = let(F.regexp_extract_all(text, F.lit(form.pattern), 0), located)
    return F.filter(spans, long_enough) if form.min_length else spans


def secret_spans(
    text: Column,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> Column:
    """The secrets of a text as an array of ``kind, start, end``, by start and then in the order of ``FORMS``.

    Random strings have the kind ``entropy``, and may coincide with a known form. ``allow_list`` holds regular
    expressions: a candidate in which one is found is passed over, but a known form never is. A null or empty text
    gives an empty array.
    """
    text = F.coalesce(text, F.lit(""))

    def is_secret(span: Column) -> Column:
        allowed = reduce(
            operator.or_, map(span["match"].rlike, allow_list), F.lit(False)
        )
        return ~allowed & _has_high_entropy(span["match"], classes)

    known = [
        _find_matches(text, form, rank) for rank, form in enumerate(SECRET_PATTERNS)
    ]
    spans = F.sort_array(
        F.concat(
            *known,
            F.filter(
                _find_matches(text, ENTROPY_CANDIDATE_PATTERN, len(SECRET_PATTERNS)),
                is_secret,
            ),
        )
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """``doc_id`` and the ``spans`` of :func:`secret_spans` for every row, repeated ones too. Reads no other column."""
    return docs.select("doc_id", secret_spans(F.col("text"), allow_list).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """``docs`` with a placeholder for each secret. All rows and other columns stay, and a null text stays null."""
    return docs.withColumn(
        "text",
        replace_spans(
            F.col("text"), secret_spans(F.col("text"), allow_list), placeholder
        ),
    )
